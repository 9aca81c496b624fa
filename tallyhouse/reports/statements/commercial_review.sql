-- The selling vendors that earn least after freight.
WITH weakest AS (
  SELECT *, struct(AdjustedProfit, -InventoryAtRisk, VendorNumber IS NULL, VendorNumber) AS place
  FROM vendor_performance_summary
  WHERE Revenue > 0
  ORDER BY place LIMIT :length
)
SELECT VendorName,
       round(Revenue, 2) AS revenue,
       round(PurchaseCost, 2) AS purchase_cost,
       round(AdjustedProfit, 2) AS adjusted_profit,
       round(AdjustedMarginPct, 2) AS adjusted_margin_pct,
       round(InventoryAtRisk, 2) AS inventory_at_risk,
       round(AvgLeadDays, 2) AS avg_lead_days,
       bigint(row_number() OVER (ORDER BY place)) AS RowOrder
FROM weakest
ORDER BY RowOrder
