SELECT VendorNumber, Brand, Classification, PurchaseCost, Revenue, AllocatedFreight, AdjustedProfit,
       AdjustedMarginPct
FROM vendor_brand_performance
