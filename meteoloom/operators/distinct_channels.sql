-- Merged channel lists (first occurrence wins) for logger, archive and energy stations; all rows otherwise.
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key, name ORDER BY file_ordinal, ordinal) AS rn
    FROM channel_headers
    WHERE provider IN ('toa5', 'toa5_archive', 'energy_workbook') AND name <> '' AND name <> 'TIMESTAMP')
  WHERE rn = 1)
SELECT provider, station_key,
       CAST(row_number() OVER (PARTITION BY provider, station_key ORDER BY file_ordinal, ordinal) - 1 AS INTEGER) AS rank,
       name, units, process
FROM firsts
UNION ALL
SELECT provider, station_key, CAST(ordinal AS INTEGER) AS rank, name, units, process
FROM channel_headers WHERE provider NOT IN ('toa5', 'toa5_archive', 'energy_workbook')
