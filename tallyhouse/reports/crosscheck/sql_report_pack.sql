WITH delivered (Report, RowCount, total) AS (
  SELECT 'sql_executive_kpis', count(*), sum(total_adjusted_profit) FROM sql_executive_kpis
  UNION ALL SELECT 'sql_vendor_scorecard', count(*), sum(adjusted_profit) FROM sql_vendor_scorecard
  UNION ALL SELECT 'sql_top_performers', count(*), sum(adjusted_profit) FROM sql_top_performers
  UNION ALL SELECT 'sql_commercial_review', count(*), sum(adjusted_profit) FROM sql_commercial_review
  UNION ALL SELECT 'sql_cost_heavy', count(*), sum(purchase_cost) FROM sql_cost_heavy
  UNION ALL SELECT 'sql_purchase_imbalance', count(*), sum(inventory_at_risk) FROM sql_purchase_imbalance
  UNION ALL SELECT 'sql_category_contribution', count(*), sum(adjusted_profit) FROM sql_category_contribution
  UNION ALL SELECT 'sql_vendor_rankings', count(*), sum(adjusted_profit) FROM sql_vendor_rankings
)
SELECT Report, RowCount, coalesce(total, 0) AS ControlTotal FROM delivered
