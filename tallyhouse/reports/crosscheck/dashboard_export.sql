WITH bars AS (
  SELECT *, row_number() OVER (
           PARTITION BY Panel ORDER BY amount DESC, PerformanceScore DESC, AdjustedProfit DESC, VendorNumber
         ) AS place
  FROM (SELECT *, unnest(['profit', 'risk']) AS Panel, unnest([AdjustedProfit, InventoryAtRisk]) AS amount
        FROM vendor_performance_summary)
  QUALIFY place <= 10
)
SELECT Panel, row_number() OVER (PARTITION BY Panel ORDER BY place DESC) AS RowOrder, VendorName,
       amount / 1000000 AS ValueMillions
FROM bars
