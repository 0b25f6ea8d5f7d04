-- With neither an allow list nor a block list every named channel is kept.
SELECT DISTINCT provider, station_key, name FROM channel_headers WHERE name <> ''
