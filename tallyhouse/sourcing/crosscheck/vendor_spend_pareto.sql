SELECT VendorNumber, spent::DOUBLE AS PurchaseCost, row_number() OVER curve AS SpendOrder,
       (sum(spent) OVER curve)::DOUBLE AS CumulativeCost,
       {ratio: 100 * sum(spent) OVER curve; sum(spent) OVER ()} AS CumulativeSharePct
FROM (SELECT VendorNumber, sum(Dollars) AS spent FROM purchase_lines GROUP BY ALL)
WINDOW curve AS (ORDER BY spent DESC, VendorNumber)
