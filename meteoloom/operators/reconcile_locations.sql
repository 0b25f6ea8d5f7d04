-- Reuse an equal Location of the station's Thing (smallest id), else create.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key
                                 ORDER BY updated_at DESC, station_id DESC) AS rn
    FROM weather_stations) WHERE rn = 1),
titles(provider, title, long_title) AS (VALUES
  ('toa5', 'Logger Station', 'Logger Weather Station'),
  ('hobo_portal', 'Portal Station', 'Portal Weather Station'),
  ('swob', 'Synoptic Station', 'Synoptic Weather Station'),
  ('toa5_archive', 'Archive Weather Station', 'Archive Historical Weather Station'),
  ('energy_workbook', 'Energy Usage', 'Historical Energy Usage')),
wanted AS (
  SELECT l.provider, l.station_key, t.title || ' ' || l.station_key AS name,
         t.long_title || ' ' || l.station_key AS description, l.longitude, l.latitude
  FROM latest l JOIN titles t USING (provider)
  WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL),
things AS (SELECT iot_id, name, description FROM sta_entities WHERE entity_type = 'Thing'),
locs AS (
  SELECT iot_id, parent_iot_id, name, description,
         json_extract_string(body, '$.encodingType') AS enc,
         json_extract_string(body, '$.location.type') AS typ,
         CAST(json_extract(body, '$.location.coordinates[0]') AS DOUBLE) AS x,
         CAST(json_extract(body, '$.location.coordinates[1]') AS DOUBLE) AS y,
         json_array_length(json_extract(body, '$.location.coordinates')) AS n
  FROM sta_entities WHERE entity_type = 'Location'),
hits AS (
  SELECT w.provider, w.station_key, min(lo.iot_id) AS iot_id
  FROM wanted w
  JOIN things th ON th.name = w.name AND th.description = w.description
  JOIN locs lo ON lo.parent_iot_id = th.iot_id AND lo.name = w.name AND lo.description = w.description
   AND lo.enc = 'application/vnd.geo+json' AND lo.typ = 'Point' AND lo.n = 2
   AND lo.x = w.longitude AND lo.y = w.latitude
  GROUP BY w.provider, w.station_key)
SELECT w.provider, w.station_key, CASE WHEN h.iot_id IS NULL THEN 'create' ELSE 'reuse' END AS outcome, h.iot_id
FROM wanted w LEFT JOIN hits h USING (provider, station_key)
