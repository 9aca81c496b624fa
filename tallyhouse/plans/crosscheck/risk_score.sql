SELECT VendorNumber, InventoryAtRisk, RiskP75, RiskP90, RiskScore, WatchlistReason FROM assessed_vendors
