SELECT * EXCLUDE (VendorNumber),
       row_number() OVER (ORDER BY VendorNumber, round(AdjustedProfit, 9), Brand, Classification) AS RowOrder
FROM weak_vendor_brands
QUALIFY RowOrder <= 20
