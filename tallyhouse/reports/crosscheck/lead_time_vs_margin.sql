SELECT VendorNumber, AvgLeadDays, AdjustedMarginPct, Revenue, PerformanceTier FROM vendor_performance_summary
