SELECT VendorName, PerformanceRank, PerformanceScore, AdjustedProfit, AdjustedMarginPct, StockTurnover,
       PerformanceTier, row_number() OVER (ORDER BY PerformanceRank, AdjustedProfit DESC, VendorNumber) AS RowOrder
FROM vendor_performance_summary
QUALIFY RowOrder <= 15
