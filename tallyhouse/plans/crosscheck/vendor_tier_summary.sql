SELECT PerformanceTier, count(DISTINCT VendorNumber) AS VendorCount,
       coalesce(sum(Revenue), 0) AS Revenue, coalesce(sum(AdjustedProfit), 0) AS AdjustedProfit,
       coalesce(sum(InventoryAtRisk), 0) AS InventoryAtRisk,
       coalesce(sum(EndingInventoryUnits), 0) AS EndingInventoryUnits,
       avg(PerformanceScore) AS AveragePerformanceScore
FROM (VALUES ('Critical'), ('Watchlist'), ('Stable'), ('High Impact')) AS tiers (PerformanceTier)
LEFT JOIN vendor_performance_summary USING (PerformanceTier)
GROUP BY PerformanceTier
ORDER BY AveragePerformanceScore DESC NULLS LAST, PerformanceTier
