SELECT {round: fsum(Revenue); 2} AS total_revenue,
       {round: fsum(PurchaseCost); 2} AS total_procurement_cost,
       {round: fsum(AdjustedProfit); 2} AS total_adjusted_profit,
       {round: 100 * fsum(AdjustedProfit) / nullif(round(fsum(Revenue), 4), 0); 2} AS adjusted_margin_pct,
       count(DISTINCT VendorNumber) AS vendor_count
FROM vendor_rollup
