-- The folded table: per station, property and instant, the row written last, whatever order rows arrived in.
SELECT provider, station_key, property, phenomenon_time, result
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY provider, station_key, property, phenomenon_time
    ORDER BY batch_id DESC, file_ordinal DESC, byte_offset DESC, line_no DESC) AS rn
  FROM observation_log)
WHERE rn = 1
