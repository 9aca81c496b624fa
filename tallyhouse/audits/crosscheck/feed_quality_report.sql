WITH fields (Feed, ColumnName, text) AS (
  SELECT 'purchases', * FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases) {fields: text}
  UNION ALL SELECT 'retail_sales', * FROM (SELECT COLUMNS(*)::VARCHAR FROM retail_sales) {fields: text}
  UNION ALL SELECT 'purchase_prices', * FROM (SELECT COLUMNS(*)::VARCHAR FROM purchase_prices) {fields: text}
  UNION ALL SELECT 'vendor_invoice', * FROM (SELECT COLUMNS(*)::VARCHAR FROM vendor_invoice) {fields: text}
  UNION ALL SELECT 'begin_inventory', * FROM (SELECT COLUMNS(*)::VARCHAR FROM begin_inventory) {fields: text}
  UNION ALL SELECT 'end_inventory', * FROM (SELECT COLUMNS(*)::VARCHAR FROM end_inventory) {fields: text}
),
judged AS (
  SELECT *, {trimmed: text} AS cleaned,
         ColumnName IN ('Quantity', 'Dollars', 'SalesQuantity', 'SalesDollars', 'ExciseTax', 'Price',
                        'PurchasePrice', 'Volume', 'Freight', 'onHand') AS holds_numbers
  FROM fields
  WHERE ColumnName != 'LineSeq'
)
SELECT Feed, ColumnName, count(*) AS RowCount, count(*) - count(cleaned) AS MissingCount,
       count(cleaned) FILTER (
         holds_numbers AND NOT {is_number: text} OR ColumnName LIKE '%Date' AND {moment: text} IS NULL
       ) AS InvalidCount,
       count(*) FILTER (holds_numbers AND {amount: text} < 0) AS NegativeCount,
       count(*) FILTER (ColumnName IN ('VendorName', 'Description', 'Classification') AND cleaned != text)
         AS PaddedCount
FROM judged
GROUP BY ALL
