SELECT VendorName, {round: v.PurchaseQuantity; 0} AS purchased_units, {round: v.SalesQuantity; 0} AS sold_units,
       {round: v.UnsoldQuantity; 0} AS unsold_units, inventory_at_risk,
       {round: v.SalesToPurchaseRatio; 2} AS sales_to_purchase_ratio,
       row_number() OVER (ORDER BY v.InventoryAtRisk DESC, v.UnsoldQuantity DESC, VendorNumber) AS RowOrder
FROM rounded_vendors
QUALIFY RowOrder <= 10
