WITH vendors AS (
  SELECT VendorNumber, round(sum(b.Revenue), 4) AS Revenue, sum(b.AllocatedFreight) AS AllocatedFreight,
         sum(b.ExciseTax) AS ExciseTax, sum(b.AdjustedProfit) AS AdjustedProfit,
         sum(SalesQuantity * unit_cost) AS CostOfGoodsSold, sum(if(unit_cost > 0, 0, b.Revenue)) AS UncostedRevenue
  FROM (SELECT *, if(AvgUnitCost > 0, AvgUnitCost, ReferencePurchasePrice) AS unit_cost
        FROM vendor_brand_performance) AS b
  GROUP BY VendorNumber
)
SELECT *, Revenue - CostOfGoodsSold - AllocatedFreight - ExciseTax AS TradingProfit,
       {ratio: 100 * TradingProfit; Revenue} AS TradingMarginPct
FROM vendors
