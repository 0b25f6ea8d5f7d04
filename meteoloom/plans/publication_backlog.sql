-- Per Datastream: readings to create or update, latest current reading, latest
-- reading on the service, and the lag in hours (never negative).
WITH plan AS (
  SELECT * FROM (
WITH cur AS (
  SELECT provider, station_key, property, phenomenon_time, result FROM (
    SELECT *, row_number() OVER (
      PARTITION BY provider, station_key, property, phenomenon_time
      ORDER BY batch_id DESC, file_ordinal DESC, byte_offset DESC, line_no DESC) AS rn
    FROM observation_log)
  WHERE rn = 1),
ch AS (
  SELECT provider, station_key, name, file_ordinal, ordinal FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key, name ORDER BY file_ordinal, ordinal) AS rn
    FROM channel_headers WHERE name <> '' AND name <> 'TIMESTAMP')
  WHERE rn = 1),
props AS (SELECT DISTINCT provider, station_key, property FROM cur),
best AS (
  SELECT * FROM (
    SELECT p.provider, p.station_key, p.property, c.name AS channel,
           row_number() OVER (PARTITION BY p.provider, p.station_key, p.property
                              ORDER BY length(c.name) DESC, c.file_ordinal, c.ordinal) AS rn
    FROM props p JOIN ch c
      ON p.provider = c.provider AND p.station_key = c.station_key AND contains(p.property, c.name))
  WHERE rn = 1),
link AS (
  SELECT b.provider, b.station_key, b.channel, min(d.iot_id) AS datastream_iot_id
  FROM (SELECT DISTINCT provider, station_key, channel FROM best) b
  JOIN sta_entities t ON t.entity_type = 'Thing' AND ends_with(t.description, ' ' || b.station_key)
  JOIN sta_entities d ON d.entity_type = 'Datastream' AND d.parent_iot_id = t.iot_id
                     AND ends_with(d.name, ' ' || b.station_key || ' ' || b.channel)
  GROUP BY b.provider, b.station_key, b.channel),
vt AS (
  SELECT DISTINCT subject,
         CASE WHEN predicate = 'rdfs:label' THEN 'label' ELSE regexp_extract(predicate, '#([^#]+)$', 1) END AS pred,
         object
  FROM vocab_triples),
units AS (
  SELECT c.provider, c.channel,
         CASE WHEN e.us IS NULL THEN 'http://www.opengis.net/def/observationType/OGC-OM/2.0/OM_Observation'
              ELSE (SELECT min(object) FROM vt WHERE vt.subject = e.us AND pred = 'observationType') END AS observation_type
  FROM (SELECT DISTINCT provider, name AS channel FROM channel_headers WHERE name <> '') c
  LEFT JOIN (SELECT subject, min(object) AS us FROM vt WHERE pred = 'matchesUnitOfMeasurement' GROUP BY subject) e
    ON e.subject = 'http://vocab.example.org/etl#' ||
       CASE c.provider WHEN 'toa5' THEN 'LoggerCSV' WHEN 'hobo_portal' THEN 'PortalTSV'
                       WHEN 'swob' THEN 'SwobXML' WHEN 'toa5_archive' THEN 'ArchiveCSV' END
       || ':' || replace(c.channel, ' ', '_')),
routed AS (
  SELECT c.*, b.channel, l.datastream_iot_id, coalesce(u.observation_type, 'http://www.opengis.net/def/observationType/OGC-OM/2.0/OM_Observation') AS otype,
         CASE WHEN (c.provider IN ('toa5', 'toa5_archive') AND c.result = 'NAN')
                OR (c.provider = 'swob' AND c.result = 'MSNG')
                OR (c.provider = 'energy_workbook' AND c.result = '- - -')
                OR (c.provider = 'hobo_portal' AND c.result = '') THEN NULL ELSE c.result END AS value,
         (b.channel IS NOT NULL) AS allowed
  FROM cur c
  LEFT JOIN best b ON b.provider = c.provider AND b.station_key = c.station_key AND b.property = c.property
  LEFT JOIN link l ON l.provider = c.provider AND l.station_key = c.station_key AND l.channel = b.channel
  LEFT JOIN units u ON u.provider = c.provider AND u.channel = b.channel),
num AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(trim(value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS n
  FROM routed),
rj AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null'
         WHEN otype = 'http://www.opengis.net/def/observationType/OGC-OM/2.0/OM_Measurement' AND n IS NOT NULL THEN CAST(n AS VARCHAR)
         WHEN otype = 'http://www.opengis.net/def/observationType/OGC-OM/2.0/OM_CountObservation' AND n IS NOT NULL THEN CAST(CAST(trunc(n) AS BIGINT) AS VARCHAR)
         ELSE CAST(to_json(value) AS VARCHAR) END AS result_json,
    CASE WHEN value IS NULL THEN 'null'
         WHEN otype IN ('http://www.opengis.net/def/observationType/OGC-OM/2.0/OM_Measurement', 'http://www.opengis.net/def/observationType/OGC-OM/2.0/OM_CountObservation') AND n IS NOT NULL THEN 'number' ELSE 'string' END AS kind
  FROM num),
fx AS (
  SELECT * FROM (
    SELECT datastream_iot_id, phenomenon_time, iot_id, result, result_time,
           CASE WHEN json_valid(result) THEN json_type(CAST(result AS JSON)) END AS jt,
           row_number() OVER (PARTITION BY datastream_iot_id, phenomenon_time ORDER BY iot_id) AS rn
    FROM sta_observations)
  WHERE rn = 1),
plan AS (
  SELECT r.provider, r.station_key, r.property, r.phenomenon_time, r.datastream_iot_id, r.result_json,
    CASE WHEN r.datastream_iot_id IS NULL OR NOT r.allowed THEN 'unavailable'
         WHEN f.iot_id IS NULL THEN 'created'
         WHEN f.result_time = r.phenomenon_time AND (
              (r.kind = 'null' AND f.jt = 'NULL')
           OR (r.kind = 'string' AND f.jt = 'VARCHAR' AND json_extract_string(f.result, '$') = r.value)
           OR (r.kind = 'number' AND f.jt IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND CAST(f.result AS DOUBLE) =
                 CAST(r.result_json AS DOUBLE))) THEN 'reused'
         ELSE 'updated' END AS outcome,
    CASE WHEN r.datastream_iot_id IS NULL OR NOT r.allowed THEN NULL ELSE f.iot_id END AS existing_iot_id
  FROM rj r LEFT JOIN fx f ON f.datastream_iot_id = r.datastream_iot_id AND f.phenomenon_time = r.phenomenon_time)
SELECT provider, station_key, property, phenomenon_time, datastream_iot_id, result_json, outcome FROM plan
  ) WHERE datastream_iot_id IS NOT NULL AND outcome <> 'unavailable'),
wanted AS (
  SELECT provider, station_key, datastream_iot_id,
         count(*) FILTER (WHERE outcome = 'created') AS to_create,
         count(*) FILTER (WHERE outcome = 'updated') AS to_update,
         max(phenomenon_time) AS latest_current
  FROM plan GROUP BY provider, station_key, datastream_iot_id),
held AS (SELECT datastream_iot_id, max(phenomenon_time) AS latest_on_service FROM sta_observations GROUP BY datastream_iot_id)
SELECT w.provider, w.station_key, w.datastream_iot_id, w.to_create, w.to_update, w.latest_current,
       h.latest_on_service,
       greatest((epoch(w.latest_current) - epoch(h.latest_on_service)) / 3600.0, 0.0) AS lag_hours
FROM wanted w LEFT JOIN held h USING (datastream_iot_id)
