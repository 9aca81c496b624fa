SELECT 'kpi_snapshot' AS Dataset, count(*) AS RowCount, coalesce(sum(Value), 0) AS ControlTotal FROM kpi_snapshot
UNION ALL SELECT 'top_spend_vendors', count(*), coalesce(sum(PurchaseCost), 0) FROM top_spend_vendors
UNION ALL SELECT 'top_inventory_exposure', count(*), coalesce(sum(InventoryAtRisk), 0) FROM top_inventory_exposure
UNION ALL SELECT 'lead_time_vs_margin', count(*), coalesce(sum(AvgLeadDays), 0) FROM lead_time_vs_margin
UNION ALL SELECT 'category_profit_pools', count(*), coalesce(sum(AdjustedProfit), 0) FROM category_profit_pools
UNION ALL SELECT 'top_10_spend_share', 1, SharePct FROM vendor_concentration WHERE Measure = 'PurchaseCost'
