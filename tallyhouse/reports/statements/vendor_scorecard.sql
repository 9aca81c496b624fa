-- Every vendor, most profitable first.
SELECT v.VendorNumber, v.VendorName,
       round(v.Revenue, 2) AS revenue,
       round(v.PurchaseCost, 2) AS purchase_cost,
       round(v.AllocatedFreight, 2) AS allocated_freight,
       round(v.AdjustedProfit, 2) AS adjusted_profit,
       round(v.AdjustedMarginPct, 2) AS adjusted_margin_pct,
       round(v.InventoryAtRisk, 2) AS inventory_at_risk,
       round(v.StockTurnover, 2) AS stock_turnover,
       round(v.AvgLeadDays, 2) AS avg_lead_days,
       v.PerformanceRank, v.PerformanceTier
FROM vendor_performance_summary AS v
ORDER BY v.AdjustedProfit DESC, revenue DESC, v.VendorNumber NULLS LAST
