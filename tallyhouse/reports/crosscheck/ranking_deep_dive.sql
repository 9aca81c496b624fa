WITH delivered (Dataset, RowCount, total) AS (
  SELECT 'metric_profile', count(*), sum(Mean) FROM metric_profile
  UNION ALL SELECT 'top_ranked_vendors', count(*), sum(PerformanceScore) FROM top_ranked_vendors
  UNION ALL SELECT 'cost_efficiency_matrix', count(*), sum(Revenue) FROM cost_efficiency_matrix
  UNION ALL SELECT 'purchase_sales_mismatch', count(*), sum(InventoryAtRisk) FROM purchase_sales_mismatch
  UNION ALL SELECT 'weak_brand_drilldown', count(*), sum(AdjustedProfit) FROM weak_brand_drilldown
)
SELECT Dataset, RowCount, coalesce(total, 0) AS ControlTotal FROM delivered
