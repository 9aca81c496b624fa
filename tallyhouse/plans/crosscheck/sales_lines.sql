-- Cleaned sales lines.
SELECT LineSeq, Store, VendorNo AS VendorNumber, Brand,
       {label: s.VendorName} AS VendorName,
       {label: s.Description} AS Description,
       {class: s.Classification} AS Classification,
       {amount: s.SalesQuantity} AS SalesQuantity,
       {amount: s.SalesDollars} AS SalesDollars,
       {amount: s.ExciseTax} AS ExciseTax,
       {moment: s.SalesDate} AS Sold
FROM retail_sales AS s
