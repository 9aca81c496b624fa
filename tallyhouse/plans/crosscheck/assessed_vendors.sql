-- The vendor summary with thresholds, risk score and reason.
WITH levels AS (
  SELECT *, quantile_cont(InventoryAtRisk, 0.75) OVER () AS RiskP75,
         quantile_cont(InventoryAtRisk, 0.9) OVER () AS RiskP90
  FROM vendor_performance_summary
)
SELECT *, {risk_score: RiskP90} AS RiskScore, {risk_reason: RiskP75} AS WatchlistReason
FROM levels
