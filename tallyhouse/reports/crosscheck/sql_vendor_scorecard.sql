SELECT VendorNumber, VendorName, revenue, purchase_cost, allocated_freight, adjusted_profit,
       adjusted_margin_pct, inventory_at_risk, stock_turnover, avg_lead_days, PerformanceRank, PerformanceTier,
       row_number() OVER (ORDER BY v.AdjustedProfit DESC, revenue DESC, VendorNumber) AS RowOrder
FROM rounded_vendors
