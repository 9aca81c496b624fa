SELECT * EXCLUDE (RiskP75, RiskP90)
FROM assessed_vendors
WHERE RiskScore > 0
ORDER BY RiskScore DESC, InventoryAtRisk DESC, AdjustedProfit, VendorNumber
LIMIT 25
