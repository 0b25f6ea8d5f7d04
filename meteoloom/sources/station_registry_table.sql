-- The registry typed: one row per station id, the first line winning.
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iata_id ORDER BY line_no) AS rn
                 FROM station_registry) WHERE rn = 1),
typed AS (
  SELECT *, CASE WHEN auto_man IN ('AUTO', 'Auto', 'Manned/Auto') THEN 'AUTO'
                 WHEN auto_man IN ('MAN', 'Manned') THEN 'MAN' END AS station_type
  FROM firsts)
SELECT iata_id, name, wmo_id, msc_id,
       TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
       TRY_CAST(elevation_m AS DOUBLE) AS elevation_m,
       data_provider, network, station_type, province, station_type IS NOT NULL AS is_valid
FROM typed
