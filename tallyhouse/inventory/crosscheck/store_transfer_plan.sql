WITH shelves AS (
  SELECT Store, Brand, greatest(sum(SalesQuantity), 0) AS demand, greatest(sum(onHand), 0) AS stock
  FROM (SELECT * FROM stock_counts WHERE NOT Opening UNION ALL BY NAME SELECT * FROM sales_lines)
  WHERE Store IS NOT NULL AND Brand IS NOT NULL
  GROUP BY ALL
),
balances AS (
  SELECT Store, Brand,
         trunc(round(stock - sum(stock) OVER brand * demand / sum(demand) OVER brand, 9)) AS excess
  FROM shelves
  WINDOW brand AS (PARTITION BY Brand)
  QUALIFY sum(demand) OVER brand > 0
),
spans AS (
  SELECT *, sum(abs(excess)) OVER queue AS stop, sum(abs(excess)) OVER queue - abs(excess) AS start
  FROM balances
  WINDOW queue AS (PARTITION BY Brand, sign(excess) ORDER BY abs(excess) DESC, Store)
)
SELECT Brand, giver.Store AS FromStore, taker.Store AS ToStore,
       (least(giver.stop, taker.stop) - greatest(giver.start, taker.start))::BIGINT AS Units
FROM spans AS giver JOIN spans AS taker USING (Brand)
WHERE giver.excess > 0 AND taker.excess < 0 AND Units > 0
