WITH measured AS (
  SELECT Metric, Value
  FROM vendor_performance_summary
  UNPIVOT (Value FOR Metric IN (PerformanceScore, AdjustedProfit, AdjustedMarginPct, StockTurnover,
                                AvgLeadDays, Revenue))
)
SELECT Metric, count(Value) AS ValueCount, avg(Value) AS Mean, stddev_samp(Value) AS StdDev,
       min(Value) AS Minimum, quantile_cont(Value, 0.25) AS P25, quantile_cont(Value, 0.5) AS P50,
       quantile_cont(Value, 0.75) AS P75, max(Value) AS Maximum
FROM (VALUES ('PerformanceScore'), ('AdjustedProfit'), ('AdjustedMarginPct'), ('StockTurnover'),
             ('AvgLeadDays'), ('Revenue')) AS metrics (Metric)
LEFT JOIN measured USING (Metric)
GROUP BY Metric
