-- Cleaned purchase lines.
SELECT LineSeq, Store, VendorNumber, Brand, PONumber,
       {label: p.VendorName} AS VendorName,
       {label: p.Description} AS Description,
       {class: p.Classification} AS Classification,
       {amount: p.Quantity} AS Quantity,
       {amount: p.Dollars} AS Dollars,
       {moment: p.PODate} AS Ordered,
       {moment: p.ReceivingDate} AS Received,
       CASE WHEN Received >= Ordered THEN date_diff('second', Ordered, Received) // 86400 END AS LeadDays
FROM purchases AS p
