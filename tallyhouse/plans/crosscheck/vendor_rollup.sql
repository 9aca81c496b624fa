WITH sums AS (
  SELECT VendorNumber,
         first(VendorName ORDER BY Revenue DESC, round(AdjustedProfit, 9) DESC, Brand, Classification) AS name,
         count(DISTINCT Brand) AS brands, count(DISTINCT Classification) AS classes,
         sum(PurchaseQuantity::DECIMAL(28, 4)) AS bought, sum(SalesQuantity::DECIMAL(28, 4)) AS sold,
         sum(PurchaseCost::DECIMAL(28, 4)) AS spent, sum(Revenue::DECIMAL(28, 4)) AS earned,
         sum(AllocatedFreight)::DECIMAL(28, 4) AS freight, sum(ExciseTax) AS tax,
         round(fsum(InventoryAtRisk), 8) AS at_risk, sum(UnsoldQuantity) AS unsold,
         sum(BeginningInventoryUnits::DECIMAL(28, 4)) AS opening, sum(EndingInventoryUnits) AS closing,
         sum(EndingInventoryRetailValue) AS closing_value, sum(PurchaseLineCount) AS lines,
         max(InvoiceCount) AS invoices, sum(LeadDaySum) AS lead_total, sum(LeadDayCount) AS lead_lines
  FROM vendor_brand_performance
  GROUP BY VendorNumber
)
SELECT VendorNumber, name AS VendorName, brands AS BrandCount, classes AS CategoryCount,
       bought::DOUBLE AS PurchaseQuantity, sold::DOUBLE AS SalesQuantity,
       spent::DOUBLE AS PurchaseCost, earned::DOUBLE AS Revenue,
       (earned - spent)::DOUBLE AS GrossProfit, freight::DOUBLE AS AllocatedFreight,
       (earned - spent - freight)::DOUBLE AS AdjustedProfit, tax AS ExciseTax,
       at_risk AS InventoryAtRisk, unsold AS UnsoldQuantity,
       opening::DOUBLE AS BeginningInventoryUnits, closing AS EndingInventoryUnits,
       closing - opening AS InventoryChangeUnits, closing_value AS EndingInventoryRetailValue,
       lines::BIGINT AS PurchaseLineCount, invoices AS InvoiceCount,
       lead_total::BIGINT AS AvgLeadDaysWeightedSum, lead_lines::BIGINT AS AvgLeadDaysWeight,
       {ratio: 100 * (earned - spent); earned} AS GrossMarginPct,
       {ratio: 100 * (earned - spent - freight); earned} AS AdjustedMarginPct,
       {ratio: sold; bought} AS StockTurnover,
       {ratio: sold; opening + bought} AS SellThroughRate,
       {ratio: earned; spent} AS SalesToPurchaseRatio,
       {ratio: lead_total; lead_lines} AS AvgLeadDays
FROM sums
