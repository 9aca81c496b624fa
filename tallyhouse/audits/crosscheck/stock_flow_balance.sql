WITH flows AS (
  SELECT Store, Brand, sum(if(Opening, onHand, 0)) AS opened, coalesce(sum(Quantity), 0) AS bought,
         coalesce(sum(SalesQuantity), 0) AS sold_units, sum(if(NOT Opening, onHand, 0)) AS closed
  FROM (SELECT * FROM stock_counts UNION ALL BY NAME SELECT * FROM purchase_lines
        UNION ALL BY NAME SELECT * FROM sales_lines)
  GROUP BY ALL
)
SELECT Store, Brand, opened::DOUBLE AS OpeningUnits, bought::DOUBLE AS PurchasedUnits,
       sold_units::DOUBLE AS SoldUnits, closed::DOUBLE AS ClosingUnits,
       (opened + bought - sold_units - closed)::DOUBLE AS UnexplainedUnits
FROM flows
WHERE opened + bought != sold_units + closed
