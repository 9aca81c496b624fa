SELECT VendorNumber, VendorName, PerformanceTier, PerformanceTier = 'High Impact' AS Protect,
       CostSharePct > median(CostSharePct) OVER ()
         AND AdjustedMarginPct < median(AdjustedMarginPct) OVER () AS Renegotiate,
       InventoryAtRisk > median(InventoryAtRisk) OVER ()
         AND AvgLeadDays > median(AvgLeadDays) OVER () AS ReduceExposure
FROM vendor_performance_summary
