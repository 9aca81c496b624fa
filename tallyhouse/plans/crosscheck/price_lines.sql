-- Cleaned price-list entries.
SELECT LineSeq, VendorNumber, Brand,
       {label: p.VendorName} AS VendorName,
       {label: p.Description} AS Description,
       {class: p.Classification} AS Classification,
       {amount: p.Price} AS Price,
       {amount: p.PurchasePrice} AS PurchasePrice,
       {amount: p.Volume} AS Volume
FROM purchase_prices AS p
