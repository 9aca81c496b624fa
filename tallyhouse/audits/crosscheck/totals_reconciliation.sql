WITH fed (Measure, total) AS (
  SELECT 'PurchaseQuantity', sum(Quantity) FROM purchase_lines
  UNION ALL SELECT 'PurchaseCost', sum(Dollars) FROM purchase_lines
  UNION ALL SELECT 'SalesQuantity', sum(SalesQuantity) FROM sales_lines
  UNION ALL SELECT 'Revenue', sum(SalesDollars) FROM sales_lines
  UNION ALL SELECT 'ExciseTax', sum(ExciseTax) FROM sales_lines
  UNION ALL SELECT 'AllocatedFreight', sum(Freight) FROM invoice_lines
  UNION ALL SELECT 'BeginningInventoryUnits', sum(onHand) FROM stock_counts WHERE Opening
  UNION ALL SELECT 'EndingInventoryUnits', sum(onHand) FROM stock_counts WHERE NOT Opening
),
curated AS (
  SELECT Measure, by_brand, amount
  FROM (SELECT true AS by_brand, * FROM vendor_brand_performance
        UNION ALL BY NAME SELECT false AS by_brand, * FROM vendor_rollup)
  UNPIVOT (amount FOR Measure IN (PurchaseQuantity, PurchaseCost, SalesQuantity, Revenue, ExciseTax,
                                  AllocatedFreight, BeginningInventoryUnits, EndingInventoryUnits))
)
SELECT Measure, coalesce(max(total), 0)::DOUBLE AS FeedTotal,
       coalesce(fsum(amount) FILTER (by_brand), 0) AS BrandTotal,
       coalesce(fsum(amount) FILTER (NOT by_brand), 0) AS VendorTotal,
       CASE WHEN abs(BrandTotal - FeedTotal) <= 0.005 + abs(FeedTotal) / 1e9 THEN 'balanced'
            WHEN BrandTotal > FeedTotal THEN 'over' ELSE 'under' END AS Status
FROM fed LEFT JOIN curated USING (Measure)
GROUP BY Measure
