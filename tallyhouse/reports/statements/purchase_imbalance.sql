-- The vendors whose purchases run furthest ahead of sales, by the value of what is unsold.
WITH overbought AS (
  SELECT *, struct(-InventoryAtRisk, -UnsoldQuantity, VendorNumber IS NULL, VendorNumber) AS place
  FROM vendor_performance_summary
  ORDER BY place LIMIT :length
)
SELECT VendorName,
       round(PurchaseQuantity) AS purchased_units,
       round(SalesQuantity) AS sold_units,
       round(UnsoldQuantity) AS unsold_units,
       round(InventoryAtRisk, 2) AS inventory_at_risk,
       round(SalesToPurchaseRatio, 2) AS sales_to_purchase_ratio,
       bigint(row_number() OVER (ORDER BY place)) AS RowOrder
FROM overbought
ORDER BY RowOrder
