SELECT VendorNumber,
       (rank() OVER profit + count(*) OVER profit) / 2 / count(*) OVER () AS ProfitPercentile,
       (rank() OVER margin + count(*) OVER margin) / 2 / count(*) OVER () AS MarginPercentile,
       (rank() OVER turns + count(*) OVER turns) / 2 / count(*) OVER () AS TurnoverPercentile,
       (rank() OVER sales + count(*) OVER sales) / 2 / count(*) OVER () AS RevenuePercentile,
       (rank() OVER speed + count(*) OVER speed) / 2 / count(*) OVER () AS LeadPercentile,
       (rank() OVER sold + count(*) OVER sold) / 2 / count(*) OVER () AS SellThroughPercentile
FROM vendor_rollup
WINDOW profit AS (ORDER BY AdjustedProfit), margin AS (ORDER BY AdjustedMarginPct),
       turns AS (ORDER BY StockTurnover), sales AS (ORDER BY Revenue),
       speed AS (ORDER BY AvgLeadDays DESC), sold AS (ORDER BY SellThroughRate)
