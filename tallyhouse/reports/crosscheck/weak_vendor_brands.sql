SELECT b.VendorNumber, VendorName, Brand, Classification, Revenue, PurchaseCost, AdjustedProfit,
       InventoryAtRisk, AvgLeadDays
FROM vendor_brand_performance AS b
JOIN (
  SELECT VendorNumber FROM vendor_performance_summary
  ORDER BY AdjustedProfit, PerformanceScore DESC, VendorNumber LIMIT 5
) AS weak ON weak.VendorNumber IS NOT DISTINCT FROM b.VendorNumber
