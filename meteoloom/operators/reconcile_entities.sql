-- Create, update or reuse for each wanted Thing and Datastream against the service's entities.
WITH wanted_things AS (
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key
                                 ORDER BY updated_at DESC, station_id DESC) AS rn
    FROM weather_stations) WHERE rn = 1),
titles(provider, title, long_title) AS (VALUES
  ('toa5', 'Logger Station', 'Logger Weather Station'),
  ('hobo_portal', 'Portal Station', 'Portal Weather Station'),
  ('swob', 'Synoptic Station', 'Synoptic Weather Station'),
  ('toa5_archive', 'Archive Weather Station', 'Archive Historical Weather Station'),
  ('energy_workbook', 'Energy Usage', 'Historical Energy Usage'))
SELECT l.provider, l.station_key,
       t.title || ' ' || l.station_key AS name,
       t.long_title || ' ' || l.station_key AS description,
       CAST(json_merge_patch(l.properties,
            json_object('provider', l.provider, 'station_id', l.station_key)) AS VARCHAR) AS properties
FROM latest l JOIN titles t USING (provider)
),
wanted_ds AS (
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
),
ex_things AS (
  SELECT name, description, min(iot_id) AS iot_id FROM sta_entities WHERE entity_type = 'Thing'
  GROUP BY name, description),
ex_thing_props AS (
  SELECT e.iot_id, json_extract(e.body, '$.properties') AS props
  FROM sta_entities e JOIN ex_things x ON e.iot_id = x.iot_id),
thing_plan AS (
  SELECT w.provider, w.station_key, w.name, x.iot_id,
         CASE WHEN x.iot_id IS NULL THEN 'create'
              WHEN list_sort(json_keys(w.properties)) = list_sort(json_keys(p.props))
               AND list_bool_and(list_transform(json_keys(w.properties),
                     lambda k: json_extract(w.properties, '$."' || k || '"') = json_extract(p.props, '$."' || k || '"')))
              THEN 'reuse' ELSE 'update' END AS outcome
  FROM wanted_things w
  LEFT JOIN ex_things x ON x.name = w.name AND x.description = w.description
  LEFT JOIN ex_thing_props p ON p.iot_id = x.iot_id),
ex_ds AS (
  SELECT * FROM (
    SELECT iot_id, parent_iot_id, name, description,
           json_extract_string(body, '$.observationType') AS otype,
           json_extract_string(body, '$.unitOfMeasurement.name') AS uname,
           json_extract_string(body, '$.unitOfMeasurement.symbol') AS usymbol,
           json_extract_string(body, '$.unitOfMeasurement.definition') AS udef,
           row_number() OVER (PARTITION BY parent_iot_id, name, description ORDER BY iot_id) AS rn
    FROM sta_entities WHERE entity_type = 'Datastream') WHERE rn = 1),
ds_plan AS (
  SELECT w.provider, w.station_key, w.name, e.iot_id,
         CASE WHEN e.iot_id IS NULL THEN 'create'
              WHEN w.observation_type IS NOT DISTINCT FROM e.otype AND w.unit_name IS NOT DISTINCT FROM e.uname
               AND w.unit_symbol IS NOT DISTINCT FROM e.usymbol AND w.unit_definition IS NOT DISTINCT FROM e.udef
              THEN 'reuse' ELSE 'update' END AS outcome
  FROM wanted_ds w
  LEFT JOIN thing_plan tp ON tp.provider = w.provider AND tp.station_key = w.station_key
  LEFT JOIN ex_ds e ON e.parent_iot_id = tp.iot_id AND e.name = w.name AND e.description = w.description)
SELECT 'Thing' AS entity_type, provider, station_key, name, outcome, iot_id FROM thing_plan
UNION ALL
SELECT 'Datastream' AS entity_type, provider, station_key, name, outcome, iot_id FROM ds_plan
