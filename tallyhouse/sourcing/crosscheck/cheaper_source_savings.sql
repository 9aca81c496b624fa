WITH sources AS (
  SELECT Brand, VendorNumber, sum(Quantity)::DOUBLE AS PurchaseQuantity, sum(Dollars)::DOUBLE AS PurchaseCost,
         {ratio: sum(Dollars); sum(Quantity)} AS UnitCost
  FROM purchase_lines
  WHERE Brand IS NOT NULL AND VendorNumber IS NOT NULL
  GROUP BY Brand, VendorNumber
  HAVING sum(Quantity) > 0 AND sum(Dollars) > 0
)
SELECT *, first_value(VendorNumber) OVER cheapest AS BestVendorNumber,
       first_value(UnitCost) OVER cheapest AS BestUnitCost,
       PurchaseQuantity * (UnitCost - first_value(UnitCost) OVER cheapest) AS Saving
FROM sources
WINDOW cheapest AS (PARTITION BY Brand ORDER BY UnitCost, VendorNumber)
QUALIFY count(*) OVER (PARTITION BY Brand) > 1
