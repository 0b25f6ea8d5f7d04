-- Energy stations' channels (two event channels, then each distinct Summary
-- header name with its unit, first file by uri winning) and the fixed
-- configuration cells of the station's last file.
WITH s AS (SELECT * FROM workbook_cells WHERE sheet = 'Summary'),
cols AS (
  SELECT n.station_key, n.uri, n.col_idx, n.value AS channel, u.value AS units
  FROM s n LEFT JOIN s u ON u.uri = n.uri AND u.row_idx = 1 AND u.col_idx = n.col_idx
  WHERE n.row_idx = 0 AND n.col_idx >= 2),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_key, channel ORDER BY uri, col_idx) AS rn FROM cols)
  WHERE rn = 1),
ranked AS (
  SELECT station_key, channel, units,
         CAST(row_number() OVER (PARTITION BY station_key ORDER BY uri, col_idx) + 1 AS INTEGER) AS ordinal
  FROM firsts),
stations AS (SELECT DISTINCT station_key FROM workbook_cells),
events AS (
  SELECT station_key, 0 AS ordinal, 'event log' AS channel, CAST(NULL AS VARCHAR) AS units FROM stations
  UNION ALL
  SELECT station_key, 1, 'event codes', NULL FROM stations),
last_file AS (SELECT station_key, max(uri) AS uri FROM workbook_cells GROUP BY station_key),
conf AS (
  SELECT f.station_key, map(list(l.value ORDER BY l.row_idx), list(v.value ORDER BY l.row_idx)) AS config
  FROM last_file f
  JOIN workbook_cells l ON l.uri = f.uri AND l.sheet = 'Configuration' AND l.col_idx = 0
   AND l.row_idx IN (3, 12, 13, 16, 17, 18, 20, 21, 25, 26, 27, 28, 36, 37)
  JOIN workbook_cells v ON v.uri = l.uri AND v.sheet = 'Configuration' AND v.row_idx = l.row_idx AND v.col_idx = 1
  GROUP BY f.station_key)
SELECT 'energy_workbook' AS provider, c.station_key, c.ordinal, c.channel, c.units,
       coalesce(k.config, MAP {}) AS config
FROM (SELECT * FROM events UNION ALL SELECT station_key, ordinal, channel, units FROM ranked) c
LEFT JOIN conf k ON k.station_key = c.station_key
