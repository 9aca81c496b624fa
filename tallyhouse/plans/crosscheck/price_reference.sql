SELECT VendorNumber, Brand, Classification,
       arg_min(VendorName, LineSeq) AS VendorName,
       arg_min(Description, LineSeq) AS Description,
       avg(Price) AS ReferenceRetailPrice,
       avg(PurchasePrice) AS ReferencePurchasePrice,
       avg(Volume) AS VolumeML
FROM price_lines
GROUP BY ALL
