-- Every vendor, scored and assessed as of the end of each month.
WITH months AS (SELECT make_date(2025, number, 1) AS ReviewMonth FROM range(1, 13) AS numbers (number)),
trades AS (
  SELECT ReviewMonth, VendorNumber, Brand, Classification,
         coalesce(sum(Quantity), 0) AS bought, coalesce(sum(Dollars), 0) AS spent,
         coalesce(sum(SalesQuantity), 0) AS sold_units, coalesce(sum(SalesDollars), 0) AS earned,
         coalesce(sum(LeadDays), 0) AS lead_total, count(LeadDays) AS lead_lines
  FROM (SELECT * FROM purchase_lines UNION ALL BY NAME SELECT * FROM sales_lines)
  JOIN months ON date_trunc('month', coalesce(Received, Sold)) <= ReviewMonth
  GROUP BY ALL
),
freight AS (
  SELECT ReviewMonth, VendorNumber, sum(Freight) AS billed_freight
  FROM invoice_lines JOIN months ON date_trunc('month', Billed) <= ReviewMonth
  GROUP BY ALL
),
vendors AS (
  SELECT t.ReviewMonth, t.VendorNumber, sum(earned) AS Revenue,
         sum(earned - spent) - if(sum(spent) > 0, coalesce(max(billed_freight), 0), 0) AS AdjustedProfit,
         {ratio: sum(sold_units); sum(bought)} AS StockTurnover,
         {ratio: sum(lead_total); sum(lead_lines)} AS AvgLeadDays,
         {ratio: sum(sold_units); sum(bought + coalesce(BeginningInventoryUnits, 0)::DECIMAL(28, 4))}
           AS SellThroughRate,
         round(fsum(greatest(bought - sold_units, 0)
                    * if(bought > 0 AND spent > 0, spent / bought, coalesce(ReferencePurchasePrice, 0))), 8)
           AS InventoryAtRisk
  FROM trades AS t
  LEFT JOIN freight AS f ON f.ReviewMonth = t.ReviewMonth AND f.VendorNumber = t.VendorNumber
  LEFT JOIN price_reference AS r ON r.VendorNumber IS NOT DISTINCT FROM t.VendorNumber
    AND r.Brand IS NOT DISTINCT FROM t.Brand AND r.Classification = t.Classification
  LEFT JOIN inventory_snapshots AS i ON i.Brand IS NOT DISTINCT FROM t.Brand AND i.Description = r.Description
  GROUP BY t.ReviewMonth, t.VendorNumber
),
scored AS (
  SELECT *, (35 * (rank() OVER profit + count(*) OVER profit) + 25 * (rank() OVER margin + count(*) OVER margin)
             + 15 * (rank() OVER turns + count(*) OVER turns) + 10 * (rank() OVER sales + count(*) OVER sales)
             + 10 * (rank() OVER speed + count(*) OVER speed) + 5 * (rank() OVER rate + count(*) OVER rate))
            / (2 * count(*) OVER review) AS score,
         quantile_cont(InventoryAtRisk, 0.75) OVER review AS high,
         quantile_cont(InventoryAtRisk, 0.9) OVER review AS heavy
  FROM vendors
  WINDOW review AS (PARTITION BY ReviewMonth),
         profit AS (PARTITION BY ReviewMonth ORDER BY AdjustedProfit),
         margin AS (PARTITION BY ReviewMonth ORDER BY {ratio: AdjustedProfit; Revenue}),
         turns AS (PARTITION BY ReviewMonth ORDER BY StockTurnover),
         sales AS (PARTITION BY ReviewMonth ORDER BY Revenue),
         speed AS (PARTITION BY ReviewMonth ORDER BY AvgLeadDays DESC),
         rate AS (PARTITION BY ReviewMonth ORDER BY SellThroughRate)
)
SELECT *, {tier: score} AS PerformanceTier, {risk_score: heavy} AS RiskScore, {risk_reason: high} AS WatchlistReason
FROM scored
