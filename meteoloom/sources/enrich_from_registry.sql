-- Registry columns (first line per id) of every bulletin station, as one JSON object plus provider.
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iata_id ORDER BY line_no) AS rn
                 FROM station_registry) WHERE rn = 1),
keys AS (SELECT DISTINCT station_key FROM weather_stations WHERE provider = 'swob')
SELECT k.station_key, f.iata_id IS NOT NULL AS matched,
       CASE WHEN f.iata_id IS NOT NULL THEN CAST(json_object(
         'iata_id', f.iata_id, 'name', f.name, 'wmo_id', f.wmo_id, 'msc_id', f.msc_id,
         'latitude', f.latitude, 'longitude', f.longitude, 'elevation_m', f.elevation_m,
         'data_provider', f.data_provider, 'network', f.network, 'auto_man', f.auto_man,
         'province', f.province, 'provider', 'swob') AS VARCHAR) END AS properties
FROM keys k LEFT JOIN firsts f ON f.iata_id = k.station_key
