WITH scored AS (
  SELECT v.*,
         {ratio: 100 * Revenue; sum(Revenue::DECIMAL(28, 4)) OVER ()} AS RevenueSharePct,
         {ratio: 100 * PurchaseCost; sum(PurchaseCost::DECIMAL(28, 4)) OVER ()} AS CostSharePct,
         round(35 * ProfitPercentile + 25 * MarginPercentile + 15 * TurnoverPercentile
               + 10 * RevenuePercentile + 10 * LeadPercentile + 5 * SellThroughPercentile, 9) AS PerformanceScore
  FROM vendor_rollup AS v
  JOIN percentile_ranks AS p ON p.VendorNumber IS NOT DISTINCT FROM v.VendorNumber
)
SELECT *, dense_rank() OVER (ORDER BY PerformanceScore DESC) AS PerformanceRank,
       {tier: PerformanceScore} AS PerformanceTier
FROM scored
ORDER BY PerformanceScore DESC, AdjustedProfit DESC, VendorNumber
