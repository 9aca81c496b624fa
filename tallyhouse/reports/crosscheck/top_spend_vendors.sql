SELECT VendorNumber, left(VendorName, 28) AS label, PurchaseCost,
       row_number() OVER (ORDER BY PurchaseCost DESC, PerformanceScore DESC, AdjustedProfit DESC, VendorNumber)
         AS RowOrder
FROM vendor_performance_summary
QUALIFY RowOrder <= 10
