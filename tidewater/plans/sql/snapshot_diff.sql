-- Table creations and deletions from successive snapshots of each sheet.
WITH s AS (
  SELECT workbook, sheet, seq, is_baseline,
         list_filter(coalesce(tables, []), lambda x: x.name IS NOT NULL) AS cur
  FROM workbook_events WHERE event = 'Snapshot' AND sheet <> 'Store'
), p AS (
  SELECT *, coalesce(lag(cur) OVER (PARTITION BY workbook, sheet ORDER BY seq), []) AS prev FROM s
), c AS (
  SELECT workbook, sheet, seq, x.name AS table_name, arg_min(x.address, x.i) AS address
  FROM (SELECT workbook, sheet, seq, prev, is_baseline,
               unnest(list_transform(cur, lambda t, i: {'name': t.name, 'address': t.address, 'i': i})) AS x FROM p)
  WHERE NOT is_baseline AND NOT list_contains(list_transform(prev, lambda t: t.name), x.name)
  GROUP BY ALL
), d AS (
  SELECT DISTINCT workbook, sheet, seq, x.name AS table_name
  FROM (SELECT workbook, sheet, seq, cur, is_baseline, unnest(prev) AS x FROM p)
  WHERE NOT is_baseline AND NOT list_contains(list_transform(cur, lambda t: t.name), x.name)
)
SELECT workbook, sheet, seq, 'TableCreated' AS event, table_name, address FROM c
UNION ALL
SELECT workbook, sheet, seq, 'TableDeleted', table_name, '' FROM d
