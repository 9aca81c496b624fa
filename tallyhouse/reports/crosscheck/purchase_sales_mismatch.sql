SELECT VendorName, PurchaseQuantity, SalesQuantity, UnsoldQuantity, InventoryAtRisk, SalesToPurchaseRatio,
       row_number() OVER (
         ORDER BY InventoryAtRisk DESC, UnsoldQuantity DESC, PerformanceScore DESC, AdjustedProfit DESC, VendorNumber
       ) AS RowOrder
FROM vendor_performance_summary
QUALIFY RowOrder <= 15
