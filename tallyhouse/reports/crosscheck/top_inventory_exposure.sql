SELECT VendorNumber, left(VendorName, 28) AS label, InventoryAtRisk,
       row_number() OVER (ORDER BY InventoryAtRisk DESC, PerformanceScore DESC, AdjustedProfit DESC, VendorNumber)
         AS RowOrder
FROM vendor_performance_summary
QUALIFY RowOrder <= 12
