SELECT VendorNumber, Brand, Classification,
       arg_min(VendorName, LineSeq) AS VendorName,
       arg_min(Description, LineSeq) AS Description,
       sum(Quantity)::DOUBLE AS PurchaseQuantity,
       sum(Dollars)::DOUBLE AS PurchaseCost,
       count(PONumber) AS PurchaseLineCount,
       coalesce(sum(LeadDays), 0)::BIGINT AS LeadDaySum,
       count(LeadDays) AS LeadDayCount
FROM purchase_lines
GROUP BY ALL
