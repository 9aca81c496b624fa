WITH merits AS (
  SELECT VendorNumber, Brand, Classification,
         unnest([35, 25, 15, 10, 10, 5]) AS weight, unnest(range(6)) AS metric,
         unnest([AdjustedProfit, AdjustedMarginPct, StockTurnover, Revenue, -AvgLeadDays, SellThroughRate]) AS merit
  FROM vendor_brand_performance
),
points AS (
  SELECT *, weight * (rank() OVER peers + count(*) OVER peers) AS earned,
         2 * count(*) OVER (PARTITION BY Classification, metric) AS possible
  FROM merits
  WINDOW peers AS (PARTITION BY Classification, metric ORDER BY round(merit::DECIMAL(38, 12), 6))
),
scored AS (
  SELECT VendorNumber, Brand, Classification, sum(earned) / max(possible) AS PerformanceScore
  FROM points
  GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY Classification ORDER BY PerformanceScore DESC) AS PerformanceRank,
       {tier: PerformanceScore} AS PerformanceTier
FROM scored
