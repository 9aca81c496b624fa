SELECT VendorNumber,
       arg_min(VendorName, LineSeq) AS VendorName,
       sum(Freight)::DOUBLE AS FreightCost,
       sum(Dollars)::DOUBLE AS InvoiceValue,
       count(DISTINCT PONumber) AS InvoiceCount
FROM invoice_lines
GROUP BY ALL
