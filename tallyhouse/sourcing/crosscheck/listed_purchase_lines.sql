-- Purchase lines with the sum and the number of their price-list entries.
SELECT p.*, listed, entries
FROM purchase_lines AS p
LEFT JOIN (
  SELECT VendorNumber, Brand, Classification, sum(PurchasePrice) AS listed, count(*) AS entries
  FROM price_lines GROUP BY ALL
) AS r ON r.VendorNumber IS NOT DISTINCT FROM p.VendorNumber
  AND r.Brand IS NOT DISTINCT FROM p.Brand AND r.Classification = p.Classification
