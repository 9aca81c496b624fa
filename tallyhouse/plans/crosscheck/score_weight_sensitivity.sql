WITH dropped AS (
  SELECT s.VendorNumber, PerformanceTier,
         35 * ProfitPercentile + 25 * MarginPercentile + 15 * TurnoverPercentile
           + 10 * RevenuePercentile + 10 * LeadPercentile + 5 * SellThroughPercentile AS score,
         unnest(['AdjustedProfit', 'AdjustedMarginPct', 'StockTurnover', 'Revenue', 'AvgLeadDays',
                 'SellThroughRate']) AS DroppedMetric,
         unnest([35, 25, 15, 10, 10, 5]) AS weight,
         unnest([ProfitPercentile, MarginPercentile, TurnoverPercentile, RevenuePercentile, LeadPercentile,
                 SellThroughPercentile]) AS percentile
  FROM vendor_performance_summary AS s
  JOIN percentile_ranks AS p ON p.VendorNumber IS NOT DISTINCT FROM s.VendorNumber
),
rescored AS (
  SELECT *, round((score - weight * percentile) * 100 / (100 - weight), 9) AS ScenarioScore FROM dropped
)
SELECT VendorNumber, DroppedMetric, ScenarioScore,
       dense_rank() OVER (PARTITION BY DroppedMetric ORDER BY ScenarioScore DESC) AS ScenarioRank,
       {tier: ScenarioScore} AS ScenarioTier, ScenarioTier != PerformanceTier AS TierChanged
FROM rescored
