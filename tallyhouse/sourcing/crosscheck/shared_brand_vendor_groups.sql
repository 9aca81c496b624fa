WITH RECURSIVE pairs AS (
  SELECT * FROM (SELECT VendorNumber, Brand FROM purchases UNION SELECT VendorNumber, Brand FROM purchase_prices)
  WHERE VendorNumber IS NOT NULL AND Brand IS NOT NULL
),
reached (origin, VendorNumber) AS (
  SELECT VendorNumber, VendorNumber FROM pairs
  UNION
  SELECT origin, rival.VendorNumber
  FROM reached JOIN pairs AS own USING (VendorNumber) JOIN pairs AS rival USING (Brand)
),
members AS (SELECT VendorNumber, min(origin) AS GroupId, count(*) AS GroupVendors FROM reached GROUP BY ALL),
supplied AS (
  SELECT *, count(DISTINCT Brand) OVER (PARTITION BY GroupId) AS GroupBrands,
         count(*) OVER (PARTITION BY Brand) AS holders
  FROM members JOIN pairs USING (VendorNumber)
)
SELECT VendorNumber, GroupId, GroupVendors, GroupBrands, count(*) FILTER (holders > 1) AS SharedBrands
FROM supplied
GROUP BY ALL
