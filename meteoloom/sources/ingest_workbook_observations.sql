-- Workbook Summary values as observations named by their own column's header;
-- -07:00 when the station's offset is unknown; the greatest uri, then row, then column, wins.
WITH s AS (SELECT * FROM workbook_cells WHERE sheet = 'Summary'),
latest AS (
  SELECT station_key, utc_offset AS off FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key ORDER BY updated_at DESC, station_id DESC) AS rn
    FROM weather_stations WHERE provider = 'energy_workbook') WHERE rn = 1),
rows AS (
  SELECT d.uri, d.row_idx, d.station_key,
         try_strptime(d.value || ' ' || t.value || ' ' || coalesce(l.off, '-07:00'), '%m/%d/%Y %I:%M:%S %p %z') AS ts
  FROM s d JOIN s t ON t.uri = d.uri AND t.row_idx = d.row_idx AND t.col_idx = 1
  LEFT JOIN latest l ON l.station_key = d.station_key
  WHERE d.col_idx = 0 AND d.row_idx >= 2),
obs AS (
  SELECT r.station_key, h.value AS property, CAST(r.ts AS TIMESTAMP) AS phenomenon_time,
         CASE WHEN v.value = '- - -' THEN NULL ELSE v.value END AS result, r.uri, r.row_idx, v.col_idx
  FROM rows r
  JOIN s v ON v.uri = r.uri AND v.row_idx = r.row_idx AND v.col_idx >= 2
  JOIN s h ON h.uri = v.uri AND h.row_idx = 0 AND h.col_idx = v.col_idx
  WHERE r.ts IS NOT NULL)
SELECT 'energy_workbook' AS provider, station_key, property, phenomenon_time, result FROM (
  SELECT *, row_number() OVER (PARTITION BY station_key, property, phenomenon_time ORDER BY uri DESC, row_idx DESC, col_idx DESC) AS rn
  FROM obs) WHERE rn = 1
