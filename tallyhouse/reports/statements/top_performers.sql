-- The best-ranked vendors with their commercial results.
WITH best AS (
  SELECT *, struct(PerformanceRank, -AdjustedProfit, VendorNumber IS NULL, VendorNumber) AS place
  FROM vendor_performance_summary
  ORDER BY place LIMIT :length
)
SELECT VendorName,
       round(Revenue, 2) AS revenue,
       round(PurchaseCost, 2) AS purchase_cost,
       round(AdjustedProfit, 2) AS adjusted_profit,
       round(AdjustedMarginPct, 2) AS adjusted_margin_pct,
       round(PerformanceScore, 2) AS performance_score,
       PerformanceRank, PerformanceTier,
       bigint(row_number() OVER (ORDER BY place)) AS RowOrder
FROM best
ORDER BY RowOrder
