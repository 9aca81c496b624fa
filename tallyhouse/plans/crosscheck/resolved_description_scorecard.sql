WITH restocked AS (
  SELECT b.VendorNumber,
         coalesce(sum(i.EndingInventoryUnits), 0) AS closing,
         sum(if(i.EndingInventoryUnits > 0, i.EndingInventoryUnits, greatest(PurchaseQuantity - SalesQuantity, 0))
             * if(AvgUnitCost > 0, AvgUnitCost, ReferencePurchasePrice)) AS at_risk,
         sum(SalesQuantity::DECIMAL(28, 4)) AS sold,
         sum((coalesce(i.BeginningInventoryUnits, 0) + PurchaseQuantity)::DECIMAL(28, 4)) AS offered
  FROM vendor_brand_performance AS b
  LEFT JOIN inventory_snapshots AS i ON i.Brand IS NOT DISTINCT FROM b.Brand AND i.Description = b.Description
  GROUP BY ALL
),
-- Of the scored metrics, only sell-through depends on stock.
reranked AS (
  SELECT *, (rank() OVER rate + count(*) OVER rate) / 2 / count(*) OVER () AS percentile
  FROM restocked
  WINDOW rate AS (ORDER BY {ratio: sold; offered})
)
SELECT s.VendorNumber, EndingInventoryUnits, InventoryAtRisk, PerformanceScore, PerformanceTier,
       closing AS ResolvedEndingInventoryUnits, at_risk AS ResolvedInventoryAtRisk,
       round(35 * ProfitPercentile + 25 * MarginPercentile + 15 * TurnoverPercentile
             + 10 * RevenuePercentile + 10 * LeadPercentile + 5 * percentile, 9) AS ResolvedPerformanceScore,
       {tier: ResolvedPerformanceScore} AS ResolvedPerformanceTier
FROM vendor_performance_summary AS s
JOIN percentile_ranks AS p ON p.VendorNumber IS NOT DISTINCT FROM s.VendorNumber
JOIN reranked AS r ON r.VendorNumber IS NOT DISTINCT FROM s.VendorNumber
