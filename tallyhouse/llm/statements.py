"""DuckDB reference SQL for validating the exact text queries on small datasets.

The statements read the `documents` and `benchmark` views and compare every window or pair by brute force.
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

REPEATED_WINDOWS = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents),
places AS (
  SELECT doc_id, place, words[place] AS word,
         if(place + 34 <= len(words), array_to_string(words[place : place + 34], ' '), NULL) AS passage
  FROM (SELECT *, generate_subscripts(words, 1) AS place FROM texts)
),
judged AS (
  SELECT *, bool_or(uses > 1) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
  FROM (SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) AS uses FROM places)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

EARLIER_STRINGS = """
WITH digits AS (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS pairs FROM documents),
places AS (
  SELECT *, string_agg(byte, '')
              OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS run
  FROM (SELECT doc_id, generate_subscripts(pairs, 1) AS place, unnest(pairs) AS byte FROM digits)
),
judged AS (
  SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
  FROM (SELECT doc_id, place, byte, len(run) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS seen FROM places)
),
edges AS (SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM judged)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN edges USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_HITS = rf"""
WITH texts AS (
  SELECT doc_id, item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE doc_id IS NULL AND len(words) > 0),
passages AS (
  SELECT doc_id, item_id, size, place, array_to_string(words[place : place + size - 1], ' ') AS passage
  FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM texts, sizes)
  WHERE doc_id IS NOT NULL OR size = least(len(words), 10)
),
hits AS (
  SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS word
  FROM passages AS d JOIN passages AS i ON i.passage = d.passage AND i.doc_id IS NULL
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^ \t-\r]+') AS words FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, array_to_string(words[place : place + 4], ' ') AS shingle
  FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM texts WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
members AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
  SELECT a.doc_id, b.doc_id AS other
  FROM members AS a JOIN members AS b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
  HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
  SELECT doc_id, doc_id AS origin FROM documents
  UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
