WITH sums (Measure, top, everyone) AS (
  SELECT 'PurchaseCost', list_sum(max(PurchaseCost, 10)), round(sum(PurchaseCost), 4) FROM vendor_rollup
  UNION ALL SELECT 'Revenue', list_sum(max(Revenue, 10)), round(sum(Revenue), 4) FROM vendor_rollup
)
SELECT Measure, coalesce(top, 0) AS TopTotal, coalesce(everyone, 0) AS PortfolioTotal,
       100 * top / nullif(everyone, 0) AS SharePct
FROM sums
