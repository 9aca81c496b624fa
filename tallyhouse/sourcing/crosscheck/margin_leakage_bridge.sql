SELECT VendorNumber,
       sum(if(listed, SalesQuantity * (ReferenceRetailPrice - ReferencePurchasePrice), 0)) AS ListProfit,
       sum(if(listed, Revenue - SalesQuantity * ReferenceRetailPrice, 0)) AS SellingPriceEffect,
       sum(if(listed, PurchaseQuantity * ReferencePurchasePrice - PurchaseCost, 0)) AS BuyingPriceEffect,
       sum(if(listed, (SalesQuantity - PurchaseQuantity) * ReferencePurchasePrice, 0)) AS StockEffect,
       sum(if(listed, 0, GrossProfit)) AS UnlistedProfit,
       -sum(AllocatedFreight) AS FreightEffect,
       sum(AdjustedProfit) AS AdjustedProfit
FROM (SELECT *, ReferenceRetailPrice > 0 AND ReferencePurchasePrice > 0 AS listed FROM vendor_brand_performance)
GROUP BY ALL
