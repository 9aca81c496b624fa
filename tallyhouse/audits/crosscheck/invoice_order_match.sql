WITH orders AS (
  SELECT VendorNumber, PONumber,
         count(*) FILTER (goods) AS receipts, sum(if(goods, Dollars, 0)) AS received_value,
         count(*) FILTER (NOT goods) AS bills, sum(if(goods, 0, Dollars)) AS billed_value,
         coalesce(sum(Freight), 0) AS carriage
  FROM (SELECT true AS goods, * FROM purchase_lines UNION ALL BY NAME SELECT false AS goods, * FROM invoice_lines)
  GROUP BY ALL
)
SELECT VendorNumber, PONumber, receipts AS ReceivedLines, received_value::DOUBLE AS ReceivedDollars,
       bills AS InvoiceLines, billed_value::DOUBLE AS InvoicedDollars, carriage::DOUBLE AS Freight,
       CASE WHEN VendorNumber IS NULL OR PONumber IS NULL THEN 'unidentified'
            WHEN bills = 0 THEN 'not_invoiced' WHEN receipts = 0 THEN 'not_received'
            WHEN billed_value > received_value + 0.01 THEN 'overbilled'
            WHEN billed_value < received_value - 0.01 THEN 'underbilled' ELSE 'matched' END AS Status
FROM orders
