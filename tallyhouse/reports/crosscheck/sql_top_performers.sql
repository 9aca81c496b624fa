SELECT VendorName, revenue, purchase_cost, adjusted_profit, adjusted_margin_pct,
       {round: v.PerformanceScore; 2} AS performance_score, PerformanceRank, PerformanceTier,
       row_number() OVER (ORDER BY PerformanceRank, v.AdjustedProfit DESC, VendorNumber) AS RowOrder
FROM rounded_vendors
QUALIFY RowOrder <= 10
