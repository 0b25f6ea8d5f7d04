-- Fetched stations without stored metadata (overwrite off).
SELECT DISTINCT provider, station_key FROM raw_documents d
WHERE NOT EXISTS (SELECT 1 FROM weather_stations w WHERE w.provider = d.provider AND w.station_key = d.station_key)
