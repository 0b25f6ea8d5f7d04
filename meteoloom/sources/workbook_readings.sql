-- Summary data rows of each workbook: UTC time from the date and 12-hour time
-- cells at the station's offset (-07:00 when unknown), and the row's values
-- named by the header row.
WITH s AS (SELECT * FROM workbook_cells WHERE sheet = 'Summary'),
latest AS (
  SELECT station_key, coalesce(utc_offset, '-07:00') AS off FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key ORDER BY updated_at DESC, station_id DESC) AS rn
    FROM weather_stations WHERE provider = 'energy_workbook') WHERE rn = 1),
rows AS (
  SELECT d.uri, d.row_idx, d.station_key,
         try_strptime(d.value || ' ' || t.value || ' ' || coalesce(l.off, '-07:00'), '%m/%d/%Y %I:%M:%S %p %z') AS ts
  FROM s d JOIN s t ON t.uri = d.uri AND t.row_idx = d.row_idx AND t.col_idx = 1
  LEFT JOIN latest l ON l.station_key = d.station_key
  WHERE d.col_idx = 0 AND d.row_idx >= 2),
vals AS (
  SELECT v.uri, v.row_idx, map(list(h.value ORDER BY v.col_idx), list(v.value ORDER BY v.col_idx)) AS "values"
  FROM s v JOIN s h ON h.uri = v.uri AND h.row_idx = 0 AND h.col_idx = v.col_idx
  WHERE v.row_idx >= 2 AND v.col_idx >= 2
  GROUP BY v.uri, v.row_idx)
SELECT r.uri, r.row_idx, r.station_key, CAST(r.ts AS TIMESTAMP) AS utc_time, coalesce(v."values", MAP {}) AS "values"
FROM rows r LEFT JOIN vals v USING (uri, row_idx)
WHERE r.ts IS NOT NULL
