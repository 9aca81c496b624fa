WITH lines AS (
  SELECT VendorNo, Brand, later, {amount: SalesQuantity} AS units, {amount: SalesDollars} AS dollars
  FROM (SELECT *, false AS later FROM retail_sales UNION ALL BY NAME SELECT *, true AS later FROM next_year_sales)
),
brands AS (
  SELECT VendorNo, Brand, sum(if(later, 0, units)) AS q0, sum(if(later, units, 0)) AS q1,
         sum(if(later, 0, dollars)) AS r0, sum(if(later, dollars, 0)) AS r1
  FROM lines
  GROUP BY ALL
)
SELECT VendorNo AS VendorNumber, sum(r0)::DOUBLE AS PriorRevenue, sum(r1)::DOUBLE AS NextRevenue,
       if(sum(r0) > 0, 100 * sum(r1 - r0)::DOUBLE / sum(r0)::DOUBLE, NULL) AS GrowthPct,
       sum(if(q0 > 0 AND q1 > 0, (q1 - q0)::DOUBLE * r0::DOUBLE / q0::DOUBLE, 0)) AS VolumeEffect,
       sum(if(q0 > 0 AND q1 > 0, r1::DOUBLE - q1::DOUBLE * r0::DOUBLE / q0::DOUBLE, 0)) AS PriceEffect,
       sum(if(q0 <= 0 AND q1 > 0, r1 - r0, 0))::DOUBLE AS NewBrandEffect,
       sum(if(q0 > 0 AND q1 <= 0, r1 - r0, 0))::DOUBLE AS DroppedBrandEffect,
       sum(if(q0 <= 0 AND q1 <= 0, r1 - r0, 0))::DOUBLE AS OtherEffect
FROM brands
GROUP BY VendorNo
