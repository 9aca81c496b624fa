WITH supply AS (SELECT VendorNumber, Brand FROM purchases UNION SELECT VendorNumber, Brand FROM purchase_prices),
judged AS (
  SELECT *, Brand IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM supply WHERE Brand = s.Brand AND VendorNumber != s.VendorNumber) AS alone
  FROM sales_lines AS s
  WHERE VendorNumber IS NOT NULL
)
SELECT VendorNumber, count(DISTINCT Brand) AS SoldBrands, count(DISTINCT Brand) FILTER (alone) AS SoleSourceBrands,
       sum(SalesDollars)::DOUBLE AS Revenue, sum(if(alone, SalesDollars, 0))::DOUBLE AS SoleSourceRevenue,
       {ratio: 100 * SoleSourceRevenue; Revenue} AS SoleSourceSharePct
FROM judged
GROUP BY VendorNumber
