-- One Sensor per station channel, described by the Datastream name and the station's procedure.
WITH ch AS (SELECT DISTINCT provider, station_key, name AS channel FROM channel_headers WHERE name <> '' AND name <> 'TIMESTAMP'),
s AS (
  SELECT provider, station_key, procedure_url FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key ORDER BY updated_at DESC, station_id DESC) AS rn
    FROM weather_stations)
  WHERE rn = 1),
named AS (
  SELECT ch.*,
    CASE ch.provider WHEN 'toa5' THEN 'Logger Station' WHEN 'hobo_portal' THEN 'Station' WHEN 'swob' THEN 'Station'
      WHEN 'toa5_archive' THEN 'Archive Historical Weather Station' WHEN 'energy_workbook' THEN 'Historical Energy Usage' END
      || ' ' || ch.station_key || ' ' || ch.channel AS ds_name,
    s.procedure_url
  FROM ch LEFT JOIN s ON s.provider = ch.provider AND s.station_key = ch.station_key)
SELECT provider, station_key, channel, ds_name || ' Sensor' AS name, ds_name || ' Sensor' AS description,
       'application/pdf' AS encoding_type, coalesce(procedure_url, 'http://example.org/unknown') AS metadata
FROM named
