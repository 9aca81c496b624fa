WITH stock AS (
  SELECT Store, Brand, sum(onHand) AS units
  FROM stock_counts
  WHERE NOT Opening AND Store IS NOT NULL AND Brand IS NOT NULL
  GROUP BY ALL
  HAVING sum(onHand) > 0
),
-- Each receipt takes what the younger ones leave of the closing stock.
assigned AS (
  SELECT Store, Brand, DATE '2025-12-31' - Received::DATE AS age,
         greatest(least(Quantity, units + Quantity - sum(Quantity) OVER youngest_first), 0) AS taken
  FROM stock JOIN purchase_lines USING (Store, Brand)
  WHERE Quantity > 0 AND Received::DATE <= DATE '2025-12-31'
  WINDOW youngest_first AS (PARTITION BY Store, Brand ORDER BY Received DESC, LineSeq)
)
SELECT Store, Brand, units::DOUBLE AS ClosingUnits,
       sum(if(age <= 90, taken, 0))::DOUBLE AS UnitsTo90Days,
       sum(if(age BETWEEN 91 AND 180, taken, 0))::DOUBLE AS UnitsTo180Days,
       sum(if(age > 180, taken, 0))::DOUBLE AS UnitsOver180Days,
       (units - coalesce(sum(taken), 0))::DOUBLE AS UnitsWithoutReceipt
FROM stock LEFT JOIN assigned USING (Store, Brand)
GROUP BY Store, Brand, units
