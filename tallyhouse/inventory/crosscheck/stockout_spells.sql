WITH receipts AS (
  SELECT LineSeq, VendorNumber, Store, Brand, {moment: PODate}::DATE AS ordered,
         {moment: ReceivingDate}::DATE AS dated, {amount: Quantity} AS units
  FROM purchases
),
moves AS (
  SELECT Store, Brand, greatest(dated, DATE '2024-12-31') AS dated, sum(units) AS units
  FROM (SELECT Store, Brand, dated, units FROM receipts
        UNION ALL SELECT Store, Brand, {moment: SalesDate}::DATE, -{amount: SalesQuantity} FROM retail_sales
        UNION ALL SELECT Store, Brand, DATE '2024-12-31', {amount: onHand} FROM begin_inventory)
  WHERE Store IS NOT NULL AND Brand IS NOT NULL AND dated IS NOT NULL
  GROUP BY ALL
),
calendar AS (
  SELECT *, DATE '2024-12-31' + unnest(range(366))::INTEGER AS dated FROM (SELECT DISTINCT Store, Brand FROM moves)
),
daily AS (
  SELECT Store, Brand, dated, sum(coalesce(units, 0)) OVER (PARTITION BY Store, Brand ORDER BY dated) AS stock
  FROM calendar LEFT JOIN moves USING (Store, Brand, dated)
),
spells AS (
  SELECT Store, Brand, min(dated) AS FirstDay, max(dated) AS LastDay, count(*) AS "Days",
         min(stock)::DOUBLE AS LowestUnits, max(dated) < DATE '2025-12-31' AS Restocked
  FROM (SELECT *, sum((stock > 0)::INTEGER) OVER (PARTITION BY Store, Brand ORDER BY dated) AS stocked FROM daily)
  WHERE stock <= 0 AND stocked > 0
  GROUP BY Store, Brand, stocked
)
SELECT s.*, LineSeq AS AwaitedLineSeq, VendorNumber
FROM spells AS s
LEFT JOIN receipts AS r
  ON r.Store = s.Store AND r.Brand = s.Brand AND units > 0 AND ordered <= FirstDay AND dated > FirstDay
QUALIFY row_number() OVER (PARTITION BY s.Store, s.Brand, FirstDay ORDER BY ordered, LineSeq) = 1
