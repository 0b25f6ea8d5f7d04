-- Current observations inside the closed report week.
SELECT provider, station_key, property, phenomenon_time, result
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY provider, station_key, property, phenomenon_time
    ORDER BY batch_id DESC, file_ordinal DESC, byte_offset DESC, line_no DESC) AS rn
  FROM observation_log)
WHERE rn = 1
  AND phenomenon_time BETWEEN TIMESTAMPTZ '2024-01-08 00:00:00+00' AND TIMESTAMPTZ '2024-01-15 00:00:00+00'
