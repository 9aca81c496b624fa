WITH spend AS (
  SELECT *, sum(PurchaseCost::DECIMAL(28, 4)) OVER (PARTITION BY VendorNumber) AS VendorSpend
  FROM vendor_brand_join
)
SELECT VendorNumber, VendorName, Brand, Description, Classification,
       PurchaseQuantity, SalesQuantity, PurchaseCost, Revenue,
       round(Revenue - PurchaseCost, 4) AS GrossProfit,
       {ratio: 100 * GrossProfit; Revenue} AS GrossMarginPct,
       if(VendorNumber IS NULL, 0, {ratio: FreightCost * PurchaseCost; VendorSpend}) AS AllocatedFreight,
       GrossProfit - AllocatedFreight AS AdjustedProfit,
       {ratio: 100 * AdjustedProfit; Revenue} AS AdjustedMarginPct,
       ExciseTax,
       {ratio: PurchaseCost; PurchaseQuantity} AS AvgUnitCost,
       {ratio: Revenue; SalesQuantity} AS AvgUnitRevenue,
       ReferencePurchasePrice, ReferenceRetailPrice, VolumeML,
       {ratio: LeadDaySum; LeadDayCount} AS AvgLeadDays,
       {ratio: SalesQuantity; PurchaseQuantity} AS StockTurnover,
       {ratio: SalesQuantity; BeginningInventoryUnits + PurchaseQuantity} AS SellThroughRate,
       {ratio: Revenue; PurchaseCost} AS SalesToPurchaseRatio,
       BeginningInventoryUnits, EndingInventoryUnits,
       EndingInventoryUnits - BeginningInventoryUnits AS InventoryChangeUnits,
       BeginningInventoryRetailValue, EndingInventoryRetailValue,
       if(EndingInventoryUnits > 0, EndingInventoryUnits, greatest(PurchaseQuantity - SalesQuantity, 0))
         AS UnsoldQuantity,
       UnsoldQuantity * if(AvgUnitCost > 0, AvgUnitCost, ReferencePurchasePrice) AS InventoryAtRisk,
       PurchaseLineCount, InvoiceCount, InvoiceValue, LeadDaySum, LeadDayCount, FreightCost
FROM spend
ORDER BY round(AdjustedProfit, 9) DESC, Revenue DESC, VendorNumber, Brand, Classification
