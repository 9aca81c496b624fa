SELECT Classification, Revenue, AdjustedProfit,
       row_number() OVER (ORDER BY AdjustedProfit DESC, Classification) AS RowOrder
FROM category_performance_summary
