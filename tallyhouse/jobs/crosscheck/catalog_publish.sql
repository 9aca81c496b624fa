-- Rows are taken apart as JSON, which keeps the order of their columns and the kind of each value.
WITH published (TableName, record) AS (
  SELECT 'vendor_brand_performance', to_json(t) FROM vendor_brand_performance AS t
  UNION ALL SELECT 'vendor_performance_summary', to_json(t) FROM vendor_performance_summary AS t
  UNION ALL SELECT 'vendor_category_performance', to_json(t) FROM vendor_category_performance AS t
  UNION ALL SELECT 'category_performance_summary', to_json(t) FROM category_performance_summary AS t
  UNION ALL SELECT 'vendor_watchlist', to_json(t) FROM vendor_watchlist AS t
  UNION ALL SELECT 'vendor_tier_summary', to_json(t) FROM vendor_tier_summary AS t
),
fields AS (
  SELECT TableName, record, unnest(json_keys(record)) AS ColumnName,
         generate_subscripts(json_keys(record), 1) AS Ordinal
  FROM published
)
SELECT TableName, ColumnName, Ordinal,
       CASE max(kind) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' ELSE 'bigint' END AS DataType,
       count(*) AS RowCount, count(kind) AS NonNullCount
FROM (SELECT *, nullif(json_type(record, '$.' || ColumnName), 'NULL') AS kind FROM fields)
GROUP BY ALL
