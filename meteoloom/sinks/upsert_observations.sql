-- The stored table after upserting a batch: the log's rows from batch 1500 on
-- replace, per key, the current rows built from the earlier batches.
WITH ranked AS (
  SELECT *, batch_id >= 1500 AS in_batch,
         row_number() OVER (
           PARTITION BY provider, station_key, property, phenomenon_time, batch_id >= 1500
           ORDER BY batch_id DESC, file_ordinal DESC, byte_offset DESC, line_no DESC) AS rn
  FROM observation_log),
sides AS (SELECT * FROM ranked WHERE rn = 1),
winner AS (
  SELECT *, row_number() OVER (
           PARTITION BY provider, station_key, property, phenomenon_time
           ORDER BY in_batch DESC) AS pick
  FROM sides)
SELECT provider, station_key, property, phenomenon_time, result,
       CAST(phenomenon_time AS DATE) AS obs_date
FROM winner WHERE pick = 1
