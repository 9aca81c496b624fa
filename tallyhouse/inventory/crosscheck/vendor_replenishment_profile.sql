WITH order_days AS (
  SELECT DISTINCT VendorNumber, min(Ordered)::DATE AS placed
  FROM purchase_lines
  WHERE PONumber IS NOT NULL AND Ordered IS NOT NULL
  GROUP BY VendorNumber, PONumber
),
gaps AS (
  SELECT VendorNumber, placed - lag(placed) OVER (PARTITION BY VendorNumber ORDER BY placed) AS gap
  FROM order_days
)
SELECT VendorNumber, count(DISTINCT PONumber) AS OrderCount, median(gap::DOUBLE) AS MedianOrderGapDays,
       count(LeadDays) AS LeadLines, quantile_cont(LeadDays::DOUBLE, 0.5) AS LeadP50,
       quantile_cont(LeadDays::DOUBLE, 0.9) AS LeadP90, stddev_samp(LeadDays) AS LeadStdDev
FROM (SELECT * FROM purchase_lines UNION ALL BY NAME SELECT * FROM gaps)
GROUP BY VendorNumber
