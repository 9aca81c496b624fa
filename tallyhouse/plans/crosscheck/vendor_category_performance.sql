WITH sums AS (
  SELECT VendorNumber, Classification,
         first(VendorName ORDER BY Revenue DESC, round(AdjustedProfit, 9) DESC, Brand) AS VendorName,
         count(DISTINCT Brand) AS BrandCount,
         round(sum(PurchaseCost), 4) AS PurchaseCost, round(sum(Revenue), 4) AS Revenue,
         sum(GrossProfit) AS GrossProfit, sum(AdjustedProfit) AS AdjustedProfit,
         sum(InventoryAtRisk) AS InventoryAtRisk, sum(EndingInventoryUnits) AS EndingInventoryUnits,
         sum(LeadDaySum)::BIGINT AS AvgLeadDaysWeightedSum, sum(LeadDayCount)::BIGINT AS AvgLeadDaysWeight
  FROM vendor_brand_performance
  GROUP BY VendorNumber, Classification
)
SELECT *, {ratio: 100 * GrossProfit; Revenue} AS GrossMarginPct,
       {ratio: 100 * AdjustedProfit; Revenue} AS AdjustedMarginPct,
       {ratio: AvgLeadDaysWeightedSum; AvgLeadDaysWeight} AS AvgLeadDays
FROM sums
ORDER BY round(AdjustedProfit, 8) DESC, Revenue DESC, VendorNumber, Classification
