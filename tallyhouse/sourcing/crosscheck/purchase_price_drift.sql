WITH months AS (
  SELECT VendorNumber, Brand, date_trunc('month', Received)::DATE AS TradeMonth,
         sum(Quantity) AS units, sum(Dollars) AS paid
  FROM purchase_lines
  WHERE Brand IS NOT NULL AND Received IS NOT NULL
  GROUP BY ALL
  HAVING units > 0 AND paid > 0
),
firsts AS (
  SELECT VendorNumber, Brand, min(TradeMonth) AS since, arg_min(paid / units, TradeMonth) AS first_cost
  FROM months
  GROUP BY ALL
)
SELECT m.VendorNumber, TradeMonth, count(*) AS ComparedBrands, sum(paid)::DOUBLE AS PaidDollars,
       sum(units * first_cost) AS DollarsAtFirstCost, PaidDollars / DollarsAtFirstCost AS PriceIndex
FROM months AS m
JOIN firsts AS f ON f.VendorNumber IS NOT DISTINCT FROM m.VendorNumber AND f.Brand = m.Brand AND TradeMonth > since
GROUP BY m.VendorNumber, TradeMonth
