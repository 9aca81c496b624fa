-- Each vendor's summary row as `v`, beside its measures as reports print them.
SELECT v, v.VendorNumber, v.VendorName, v.PerformanceRank, v.PerformanceTier,
       {round: v.Revenue; 2} AS revenue,
       {round: v.PurchaseCost; 2} AS purchase_cost,
       {round: v.AllocatedFreight; 2} AS allocated_freight,
       {round: v.AdjustedProfit; 2} AS adjusted_profit,
       {round: v.AdjustedMarginPct; 2} AS adjusted_margin_pct,
       {round: v.InventoryAtRisk; 2} AS inventory_at_risk,
       {round: v.StockTurnover; 2} AS stock_turnover,
       {round: v.AvgLeadDays; 2} AS avg_lead_days
FROM vendor_performance_summary AS v
