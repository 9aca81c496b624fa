SELECT Classification, VendorCount, BrandCount,
       {round: c.Revenue; 2} AS revenue, {round: c.PurchaseCost; 2} AS purchase_cost,
       {round: c.AdjustedProfit; 2} AS adjusted_profit, {round: c.GrossMarginPct; 2} AS gross_margin_pct,
       row_number() OVER (ORDER BY c.AdjustedProfit DESC, {round: c.Revenue; 2} DESC, Classification) AS RowOrder
FROM category_performance_summary AS c
