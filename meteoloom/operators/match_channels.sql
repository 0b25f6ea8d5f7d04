-- Each distinct raw property's channel: the longest contained channel name, then the first position.
WITH ch AS (
  SELECT provider, station_key, name, file_ordinal, ordinal FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key, name ORDER BY file_ordinal, ordinal) AS rn
    FROM channel_headers WHERE name <> '' AND name <> 'TIMESTAMP')
  WHERE rn = 1),
props AS (SELECT DISTINCT provider, station_key, property FROM observation_log),
cand AS (
  SELECT p.provider, p.station_key, p.property, c.name,
         row_number() OVER (PARTITION BY p.provider, p.station_key, p.property
                            ORDER BY length(c.name) DESC, c.file_ordinal, c.ordinal) AS rn
  FROM props p JOIN ch c
    ON p.provider = c.provider AND p.station_key = c.station_key AND contains(p.property, c.name))
SELECT p.provider, p.station_key, p.property, c.name AS channel
FROM props p LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c
  ON p.provider = c.provider AND p.station_key = c.station_key AND p.property = c.property
