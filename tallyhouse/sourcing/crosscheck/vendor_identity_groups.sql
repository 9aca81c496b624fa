WITH RECURSIVE mentions AS (
  SELECT VendorNumber, Dollars,
         nullif(lower(regexp_replace(VendorName, '[\t-\r\x85\pZ]+', ' ', 'g')), 'unknown') AS name
  FROM (SELECT VendorNumber, VendorName, Dollars FROM purchase_lines
        UNION ALL SELECT VendorNumber, VendorName, 0 FROM sales_lines
        UNION ALL SELECT VendorNumber, VendorName, 0 FROM price_lines
        UNION ALL SELECT VendorNumber, VendorName, 0 FROM invoice_lines)
  WHERE VendorNumber IS NOT NULL
),
pairs AS (SELECT DISTINCT VendorNumber, name FROM mentions),
vendors AS (SELECT VendorNumber, count(DISTINCT name) AS NameCount, sum(Dollars) AS spent FROM mentions GROUP BY ALL),
reached (origin, VendorNumber) AS (
  SELECT VendorNumber, VendorNumber FROM pairs
  UNION
  SELECT origin, namesake.VendorNumber
  FROM reached JOIN pairs AS own USING (VendorNumber) JOIN pairs AS namesake USING (name)
)
SELECT own.VendorNumber, min(other.VendorNumber) AS SupplierId, count(*) AS SupplierVendors, own.NameCount,
       sum(other.spent)::DOUBLE AS SupplierPurchaseCost
FROM reached
JOIN vendors AS own ON own.VendorNumber = origin
JOIN vendors AS other ON other.VendorNumber = reached.VendorNumber
GROUP BY ALL
