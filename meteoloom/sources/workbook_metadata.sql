-- Each workbook's channel list (two event channels, then the Summary header
-- names from column 2 on), their units, and the fixed configuration cells.
WITH s AS (SELECT * FROM workbook_cells WHERE sheet = 'Summary'),
files AS (SELECT DISTINCT uri, station_key FROM workbook_cells),
names AS (
  SELECT n.uri, list(n.value ORDER BY n.col_idx) AS names, list(u.value ORDER BY n.col_idx) AS units
  FROM s n LEFT JOIN s u ON u.uri = n.uri AND u.row_idx = 1 AND u.col_idx = n.col_idx
  WHERE n.row_idx = 0 AND n.col_idx >= 2 GROUP BY n.uri),
conf AS (
  SELECT l.uri, map(list(l.value ORDER BY l.row_idx), list(v.value ORDER BY l.row_idx)) AS config
  FROM workbook_cells l JOIN workbook_cells v
    ON v.uri = l.uri AND v.sheet = 'Configuration' AND v.row_idx = l.row_idx AND v.col_idx = 1
  WHERE l.sheet = 'Configuration' AND l.col_idx = 0
    AND l.row_idx IN (3, 12, 13, 16, 17, 18, 20, 21, 25, 26, 27, 28, 36, 37)
  GROUP BY l.uri)
SELECT f.uri, f.station_key,
       list_concat(['event log', 'event codes'], coalesce(n.names, [])) AS channels,
       list_concat([NULL, NULL]::VARCHAR[], coalesce(n.units, [])) AS units,
       coalesce(c.config, MAP {}) AS config
FROM files f LEFT JOIN names n USING (uri) LEFT JOIN conf c USING (uri)
