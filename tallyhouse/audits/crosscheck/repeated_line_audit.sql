WITH lines AS (
  SELECT 'purchases' AS Feed, * FROM purchases
  UNION ALL BY NAME SELECT 'vendor_invoice' AS Feed, * FROM vendor_invoice
  UNION ALL BY NAME
  SELECT 'retail_sales' AS Feed, * RENAME (VendorNo AS VendorNumber, SalesDollars AS Dollars) FROM retail_sales
),
sets AS (SELECT * EXCLUDE (LineSeq), list(LineSeq) AS members FROM lines GROUP BY ALL)
SELECT Feed, list_min(members) AS FirstLineSeq, list_max(members) AS LastLineSeq, VendorNumber,
       len(members) AS Copies, (len(members) - 1) * {amount: Dollars}::DOUBLE AS ExcessDollars
FROM sets
WHERE len(members) > 1
