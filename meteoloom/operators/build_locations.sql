-- The GeoJSON point of each station that has a position.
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
  ('energy_workbook', 'Energy Usage', 'Historical Energy Usage'))
SELECT l.provider, l.station_key,
       t.title || ' ' || l.station_key AS name,
       t.long_title || ' ' || l.station_key AS description,
       'application/vnd.geo+json' AS encoding_type,
       {'type': 'Point', 'coordinates': [l.longitude, l.latitude]} AS location
FROM latest l JOIN titles t USING (provider)
WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL
