SELECT unnest(['Vendor Count', 'Total Revenue', 'Total Purchase Cost', 'Adjusted Profit', 'Gross Margin %',
               'Inventory at Risk']) AS Metric,
       unnest([count(DISTINCT VendorNumber), coalesce(sum(Revenue), 0), coalesce(sum(PurchaseCost), 0),
               coalesce(sum(AdjustedProfit), 0), 100 * sum(AdjustedProfit) / nullif(round(sum(Revenue), 4), 0),
               coalesce(sum(InventoryAtRisk), 0)]) AS Value,
       unnest(range(1, 7)) AS RowOrder
FROM vendor_rollup
