WITH traded AS (
  SELECT VendorNumber, Brand, Classification FROM purchase_totals
  UNION SELECT VendorNumber, Brand, Classification FROM sales_totals
),
joined AS (
  SELECT t.*,
         coalesce(p.VendorName, s.VendorName) AS VendorName,
         coalesce(p.Description, s.Description) AS Description,
         PurchaseQuantity, PurchaseCost, PurchaseLineCount, LeadDaySum, LeadDayCount,
         SalesQuantity, Revenue, ExciseTax, ReferenceRetailPrice, ReferencePurchasePrice, VolumeML,
         FreightCost, InvoiceValue, InvoiceCount, i.* EXCLUDE (Brand, Description)
  FROM traded AS t
  LEFT JOIN purchase_totals AS p ON p.VendorNumber IS NOT DISTINCT FROM t.VendorNumber
    AND p.Brand IS NOT DISTINCT FROM t.Brand AND p.Classification = t.Classification
  LEFT JOIN sales_totals AS s ON s.VendorNumber IS NOT DISTINCT FROM t.VendorNumber
    AND s.Brand IS NOT DISTINCT FROM t.Brand AND s.Classification = t.Classification
  LEFT JOIN price_reference AS r ON r.VendorNumber IS NOT DISTINCT FROM t.VendorNumber
    AND r.Brand IS NOT DISTINCT FROM t.Brand AND r.Classification = t.Classification
  LEFT JOIN freight_totals AS f ON f.VendorNumber IS NOT DISTINCT FROM t.VendorNumber
  LEFT JOIN inventory_snapshots AS i ON i.Brand IS NOT DISTINCT FROM t.Brand AND i.Description = r.Description
)
SELECT VendorNumber, Brand, Classification, VendorName, Description,
       coalesce(COLUMNS(* EXCLUDE (VendorNumber, Brand, Classification, VendorName, Description)), 0)
FROM joined
