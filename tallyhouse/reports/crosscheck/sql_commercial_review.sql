SELECT VendorName, revenue, purchase_cost, adjusted_profit, adjusted_margin_pct, inventory_at_risk, avg_lead_days,
       row_number() OVER (ORDER BY v.AdjustedProfit, v.InventoryAtRisk DESC, VendorNumber) AS RowOrder
FROM rounded_vendors
WHERE v.Revenue > 0
QUALIFY RowOrder <= 10
