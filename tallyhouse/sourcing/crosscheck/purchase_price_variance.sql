WITH judged AS (
  SELECT *, coalesce(listed > 0 AND Quantity > 0 AND Dollars > 0, false) AS comparable,
         Quantity * listed / entries AS list_cost, (Dollars - 0.01) * entries > Quantity * listed AS overpaid
  FROM listed_purchase_lines
)
SELECT VendorNumber, count(*) FILTER (comparable) AS ComparedLines,
       count(*) FILTER (NOT comparable) AS SkippedLines,
       sum(if(comparable, Dollars, 0))::DOUBLE AS PaidDollars, sum(if(comparable, list_cost, 0)) AS ListDollars,
       sum(if(comparable AND overpaid, Dollars - list_cost, 0)) AS OverpaidDollars,
       PaidDollars / nullif(ListDollars, 0) AS PriceIndex
FROM judged
GROUP BY VendorNumber
