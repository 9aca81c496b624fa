WITH claims AS (
  SELECT j.Brand, j.Classification, r.Description
  FROM vendor_brand_join AS j
  LEFT JOIN price_reference AS r ON r.VendorNumber IS NOT DISTINCT FROM j.VendorNumber
    AND r.Brand IS NOT DISTINCT FROM j.Brand AND r.Classification = j.Classification
)
SELECT i.Brand, i.Description, count(*) FILTER (c.Description = i.Description) AS TimesCounted,
       CASE WHEN TimesCounted > 1 THEN 'shared' WHEN count(c.Classification) = 0 THEN 'not_traded'
            WHEN count(c.Description) = 0 THEN 'no_price_entry' ELSE 'description_differs' END AS Cause,
       EndingInventoryUnits, EndingInventoryUnits * (TimesCounted - 1) AS MiscountedUnits
FROM inventory_snapshots AS i
LEFT JOIN claims AS c ON c.Brand IS NOT DISTINCT FROM i.Brand
GROUP BY i.Brand, i.Description, EndingInventoryUnits
HAVING TimesCounted != 1
