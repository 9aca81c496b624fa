WITH charged AS (
  SELECT LineSeq, VendorNumber, i.Dollars::DOUBLE AS Dollars, i.Freight::DOUBLE AS Freight
  FROM invoice_lines AS i
  WHERE VendorNumber IS NOT NULL AND i.Dollars > 0 AND i.Freight > 0
),
fitted AS (
  SELECT *, count(*) OVER vendor AS VendorInvoices,
         CASE WHEN count(*) OVER vendor >= 5 AND count(DISTINCT Dollars) OVER vendor > 1
              THEN regr_intercept(Freight, Dollars) OVER vendor + Dollars * regr_slope(Freight, Dollars) OVER vendor
         END AS ExpectedFreight
  FROM charged
  WINDOW vendor AS (PARTITION BY VendorNumber)
)
SELECT *, coalesce(ExpectedFreight > 0 AND Freight > 2 * ExpectedFreight, false) AS Overcharged FROM fitted
