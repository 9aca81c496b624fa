-- The vendors that take the most spend, and what they return for it. Shares are of the whole portfolio.
WITH costliest AS (
  SELECT *, struct(-PurchaseCost, VendorNumber IS NULL, VendorNumber) AS place
  FROM vendor_performance_summary
  ORDER BY place LIMIT :length
)
SELECT VendorName,
       round(PurchaseCost, 2) AS purchase_cost,
       round(CostSharePct, 2) AS cost_share_pct,
       round(Revenue, 2) AS revenue,
       round(RevenueSharePct, 2) AS revenue_share_pct,
       round(AdjustedMarginPct, 2) AS adjusted_margin_pct,
       bigint(row_number() OVER (ORDER BY place)) AS RowOrder
FROM costliest
ORDER BY RowOrder
