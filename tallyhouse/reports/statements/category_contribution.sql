-- Every product class, most profitable first.
SELECT c.Classification, c.VendorCount, c.BrandCount,
       round(c.Revenue, 2) AS revenue,
       round(c.PurchaseCost, 2) AS purchase_cost,
       round(c.AdjustedProfit, 2) AS adjusted_profit,
       round(c.GrossMarginPct, 2) AS gross_margin_pct
FROM category_performance_summary AS c
ORDER BY c.AdjustedProfit DESC, revenue DESC, c.Classification
