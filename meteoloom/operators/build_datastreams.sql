-- The Datastream of every station channel: names, unit and observation type
-- from the vocabulary (channel units as fallback), observed property name,
-- and the id of the existing Sensor of the same name.
WITH t AS (
  SELECT DISTINCT subject,
         CASE WHEN predicate = 'rdfs:label' THEN 'label' ELSE regexp_extract(predicate, '#([^#]+)$', 1) END AS pred,
         object
  FROM vocab_triples),
ch AS (SELECT DISTINCT provider, station_key, name AS channel FROM channel_headers
       WHERE name <> '' AND name <> 'TIMESTAMP'),
units AS (
  SELECT provider, name AS channel, units FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, name ORDER BY header_id) AS rn
    FROM channel_headers WHERE name <> '')
  WHERE rn = 1),
keyed AS (
  SELECT u.*,
         'http://vocab.example.org/etl#' ||
         CASE provider WHEN 'toa5' THEN 'LoggerCSV' WHEN 'hobo_portal' THEN 'PortalTSV'
                       WHEN 'swob' THEN 'SwobXML' WHEN 'toa5_archive' THEN 'ArchiveCSV' END
         || ':' || replace(channel, ' ', '_') AS subject
  FROM units u),
uedge AS (SELECT subject, min(object) AS us FROM t WHERE pred = 'matchesUnitOfMeasurement' GROUP BY subject),
pedge AS (SELECT subject, min(object) AS ps FROM t WHERE pred = 'matchesObservedProperty' GROUP BY subject),
vocab AS (
  SELECT k.provider, k.channel,
    CASE WHEN ue.us IS NULL THEN k.units ELSE (SELECT min(object) FROM t WHERE t.subject = ue.us AND pred = 'label') END AS unit_name,
    CASE WHEN ue.us IS NULL THEN k.units ELSE (SELECT min(object) FROM t WHERE t.subject = ue.us AND pred = 'symbol') END AS unit_symbol,
    CASE WHEN ue.us IS NULL THEN '' ELSE (SELECT min(object) FROM t WHERE t.subject = ue.us AND pred = 'definition') END AS unit_definition,
    CASE WHEN ue.us IS NULL THEN 'http://www.opengis.net/def/observationType/OGC-OM/2.0/OM_Observation'
         ELSE (SELECT min(object) FROM t WHERE t.subject = ue.us AND pred = 'observationType') END AS observation_type,
    CASE WHEN pe.ps IS NULL THEN k.channel
         ELSE coalesce((SELECT min(object) FROM t WHERE t.subject = pe.ps AND pred = 'label'), k.channel) END AS observed_property
  FROM keyed k LEFT JOIN uedge ue ON ue.subject = k.subject LEFT JOIN pedge pe ON pe.subject = k.subject),
named AS (
  SELECT ch.*,
    CASE ch.provider WHEN 'toa5' THEN 'Logger Station' WHEN 'hobo_portal' THEN 'Station' WHEN 'swob' THEN 'Station'
      WHEN 'toa5_archive' THEN 'Archive Historical Weather Station' WHEN 'energy_workbook' THEN 'Historical Energy Usage' END
      || ' ' || ch.station_key || ' ' || ch.channel AS name,
    CASE ch.provider WHEN 'toa5' THEN 'Logger Station' WHEN 'hobo_portal' THEN 'Portal Station' WHEN 'swob' THEN 'Synoptic Station'
      WHEN 'toa5_archive' THEN 'Archive Historical Weather Station' WHEN 'energy_workbook' THEN 'Historical Energy Usage' END
      || ' ' || ch.station_key || ' ' || ch.channel AS description
  FROM ch),
sensors AS (SELECT name, min(iot_id) AS iot_id FROM sta_entities WHERE entity_type = 'Sensor' GROUP BY name)
SELECT n.provider, n.station_key, n.channel, n.name, n.description,
       v.unit_name, v.unit_symbol, v.unit_definition, v.observation_type, v.observed_property,
       s.iot_id AS sensor_iot_id
FROM named n
LEFT JOIN vocab v ON v.provider = n.provider AND v.channel = n.channel
LEFT JOIN sensors s ON s.name = n.name || ' Sensor'
