WITH listed AS (
  SELECT *, row_number() OVER (
           PARTITION BY ReviewMonth ORDER BY RiskScore DESC, InventoryAtRisk DESC, AdjustedProfit, VendorNumber
         ) AS RowOrder
  FROM monthly_vendors
  WHERE RiskScore > 0
  QUALIFY RowOrder <= 25
),
spells AS (
  SELECT *, month(ReviewMonth) - row_number() OVER (PARTITION BY VendorNumber ORDER BY ReviewMonth) AS spell
  FROM listed
)
SELECT ReviewMonth, VendorNumber, RowOrder, PerformanceTier, AdjustedProfit::DOUBLE AS AdjustedProfit,
       InventoryAtRisk, RiskScore, WatchlistReason,
       row_number() OVER (PARTITION BY VendorNumber, spell ORDER BY ReviewMonth) AS MonthsListed
FROM spells
