-- Drift in portal station pages: no HTML 4.01 Transitional doctype, or a
-- Unit number that differs from the station id before the dash.
WITH pages AS (
  SELECT doc_id, station_key, content,
         regexp_extract(content, 'Unit\s+([0-9]+)', 1) AS unit
  FROM raw_documents WHERE provider = 'hobo_portal' AND contains(uri, 'station.php')),
findings AS (
  SELECT doc_id, station_key, 'not_html401' AS rule FROM pages
  WHERE NOT contains(upper(content), upper('-//W3C//DTD HTML 4.01 Transitional//EN'))
  UNION ALL
  SELECT doc_id, station_key, 'unit_mismatch' FROM pages
  WHERE unit <> '' AND unit <> split_part(station_key, '-', 1))
SELECT doc_id, station_key, rule, 'warning' AS severity FROM findings
