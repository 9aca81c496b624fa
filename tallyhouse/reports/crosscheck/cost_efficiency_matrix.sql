SELECT VendorNumber, CostSharePct, AdjustedMarginPct, Revenue, PerformanceTier,
       median(CostSharePct) OVER () AS MedianCostSharePct,
       median(AdjustedMarginPct) OVER () AS MedianAdjustedMarginPct
FROM vendor_performance_summary
