-- One templated row per station from its latest stored row, with archive and energy defaults.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key ORDER BY updated_at DESC, station_id DESC) AS rn
    FROM weather_stations)
  WHERE rn = 1),
n AS (
  SELECT *,
    CASE provider WHEN 'toa5' THEN 'Logger Station' WHEN 'hobo_portal' THEN 'Portal Station'
      WHEN 'swob' THEN 'Synoptic Station' WHEN 'toa5_archive' THEN 'Archive Weather Station'
      WHEN 'energy_workbook' THEN 'Energy Usage' END AS short_title,
    CASE provider WHEN 'toa5' THEN 'Logger Weather Station' WHEN 'hobo_portal' THEN 'Portal Weather Station'
      WHEN 'swob' THEN 'Synoptic Weather Station' WHEN 'toa5_archive' THEN 'Archive Historical Weather Station'
      WHEN 'energy_workbook' THEN 'Historical Energy Usage' END AS long_title,
    CASE WHEN regexp_matches(utc_offset, '^[+-][0-9]{2}:?[0-9]{2}$')
         THEN regexp_replace(utc_offset, '^([+-][0-9]{2}):?([0-9]{2})$', '\1:\2') END AS offset_norm,
    provider IN ('toa5_archive', 'energy_workbook') AS defaulted
  FROM s)
SELECT provider, station_key, short_title || ' ' || station_key AS name, long_title || ' ' || station_key AS description,
       CASE WHEN defaulted THEN coalesce(latitude, 61.02741) ELSE latitude END AS latitude,
       CASE WHEN defaulted THEN coalesce(longitude, -138.41071) ELSE longitude END AS longitude,
       elevation,
       CASE WHEN defaulted THEN coalesce(offset_norm, '-07:00') ELSE offset_norm END AS utc_offset
FROM n
