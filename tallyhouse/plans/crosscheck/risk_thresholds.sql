SELECT quantile_cont(InventoryAtRisk, 0.75) AS RiskP75, quantile_cont(InventoryAtRisk, 0.9) AS RiskP90
FROM vendor_rollup
