WITH months AS (
  SELECT VendorNumber, date_trunc('month', coalesce(Received, Sold))::DATE AS TradeMonth,
         coalesce(sum(Quantity), 0)::DOUBLE AS PurchasedUnits, coalesce(sum(Dollars), 0)::DOUBLE AS PurchaseCost,
         coalesce(sum(SalesQuantity), 0)::DOUBLE AS SoldUnits, coalesce(sum(SalesDollars), 0)::DOUBLE AS Revenue
  FROM (SELECT * FROM purchase_lines UNION ALL BY NAME SELECT * FROM sales_lines)
  WHERE coalesce(Received, Sold) IS NOT NULL
  GROUP BY ALL
),
spells AS (
  SELECT *, PurchasedUnits > SoldUnits AS building,
         12 * year(TradeMonth) + month(TradeMonth)
           - row_number() OVER (PARTITION BY VendorNumber, building ORDER BY TradeMonth) AS spell
  FROM months
)
SELECT * EXCLUDE (building, spell),
       sum(PurchasedUnits - SoldUnits) OVER (PARTITION BY VendorNumber ORDER BY TradeMonth) AS CumulativeNetUnits,
       if(building, row_number() OVER (PARTITION BY VendorNumber, building, spell ORDER BY TradeMonth), 0)
         AS BuildupStreak
FROM spells
