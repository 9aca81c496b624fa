SELECT VendorNumber, Brand, Classification,
       row_number() OVER (PARTITION BY VendorNumber ORDER BY round(AdjustedProfit, 9), Brand, Classification)
         AS LossOrder,
       PurchaseCost, Revenue, AdjustedProfit, count(*) OVER vendor AS LossRows,
       100 * AdjustedProfit / sum(AdjustedProfit) OVER vendor AS LossSharePct
FROM allocate_freight
WHERE round(AdjustedProfit, 9) < 0
WINDOW vendor AS (PARTITION BY VendorNumber)
QUALIFY LossOrder <= 5
