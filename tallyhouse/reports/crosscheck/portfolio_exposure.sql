SELECT coalesce(sum(v.EndingInventoryUnits), 0) AS EndingInventoryUnits,
       coalesce(fsum(v.InventoryAtRisk), 0) AS InventoryAtRisk,
       count(*) FILTER (v.AdjustedProfit < 0) AS LossMakingVendors,
       coalesce(fsum(v.InventoryAtRisk), 0) / 10 AS WorkingCapitalRelease
FROM vendor_rollup AS v
