WITH sums AS (
  SELECT Classification, count(DISTINCT VendorNumber) AS VendorCount, count(DISTINCT Brand) AS BrandCount,
         round(sum(PurchaseCost), 4) AS PurchaseCost, round(sum(Revenue), 4) AS Revenue,
         sum(GrossProfit) AS GrossProfit, sum(AdjustedProfit) AS AdjustedProfit,
         sum(InventoryAtRisk) AS InventoryAtRisk
  FROM vendor_brand_performance
  GROUP BY Classification
)
SELECT *, {ratio: 100 * GrossProfit; Revenue} AS GrossMarginPct
FROM sums
ORDER BY AdjustedProfit DESC, Classification
