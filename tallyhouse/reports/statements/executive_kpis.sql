-- The portfolio in one row. Sums are taken as decimals, so partitioning cannot move a cent.
WITH portfolio AS (
  SELECT sum(CAST(Revenue AS DECIMAL(28, 4))) AS earned,
         sum(CAST(PurchaseCost AS DECIMAL(28, 4))) AS spent,
         sum(CAST(AdjustedProfit AS DECIMAL(28, 4))) AS kept,
         count(VendorNumber) AS vendor_count
  FROM vendor_performance_summary
)
SELECT CAST(round(earned, 2) AS DOUBLE) AS total_revenue,
       CAST(round(spent, 2) AS DOUBLE) AS total_procurement_cost,
       CAST(round(kept, 2) AS DOUBLE) AS total_adjusted_profit,
       round(try_divide(CAST(kept * 1000000 AS DOUBLE), CAST(earned * 10000 AS DOUBLE)), 2)
         AS adjusted_margin_pct,
       vendor_count
FROM portfolio
