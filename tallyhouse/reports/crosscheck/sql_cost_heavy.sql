SELECT VendorName, purchase_cost, {round: v.CostSharePct; 2} AS cost_share_pct,
       revenue, {round: v.RevenueSharePct; 2} AS revenue_share_pct, adjusted_margin_pct,
       row_number() OVER (ORDER BY v.PurchaseCost DESC, VendorNumber) AS RowOrder
FROM rounded_vendors
QUALIFY RowOrder <= 10
