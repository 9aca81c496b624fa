-- Cleaned invoices.
SELECT LineSeq, VendorNumber, PONumber,
       {label: i.VendorName} AS VendorName,
       {amount: i.Dollars} AS Dollars,
       {amount: i.Freight} AS Freight,
       {moment: i.InvoiceDate} AS Billed
FROM vendor_invoice AS i
