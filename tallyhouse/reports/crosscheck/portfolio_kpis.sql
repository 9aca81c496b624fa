SELECT vendor_count, coalesce(total_revenue, 0) AS total_revenue,
       coalesce(total_procurement_cost, 0) AS total_cost,
       coalesce(total_adjusted_profit, 0) AS total_adjusted_profit,
       coalesce(adjusted_margin_pct, 0) AS adjusted_margin_pct,
       (SELECT {round: InventoryAtRisk; 2} FROM portfolio_exposure) AS inventory_at_risk
FROM sql_executive_kpis
