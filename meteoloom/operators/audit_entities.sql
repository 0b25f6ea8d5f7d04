-- Problems to fix before publishing: long Thing or ObservedProperty texts,
-- empty ObservedProperty fields, stations without a position or a channel.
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
  ('energy_workbook', 'Energy Usage', 'Historical Energy Usage')),
things AS (
  SELECT l.provider, l.station_key, t.title || ' ' || l.station_key AS name,
         t.long_title || ' ' || l.station_key AS description
  FROM latest l JOIN titles t USING (provider)),
t AS (
  SELECT DISTINCT subject,
         CASE WHEN predicate = 'rdfs:label' THEN 'label' ELSE regexp_extract(predicate, '#([^#]+)$', 1) END AS pred,
         object
  FROM vocab_triples),
chs AS (SELECT DISTINCT provider, name AS channel FROM channel_headers WHERE name <> ''),
keyed AS (
  SELECT provider, channel,
         'http://vocab.example.org/etl#' ||
         CASE provider WHEN 'toa5' THEN 'LoggerCSV' WHEN 'hobo_portal' THEN 'PortalTSV'
                       WHEN 'swob' THEN 'SwobXML' WHEN 'toa5_archive' THEN 'ArchiveCSV' END
         || ':' || replace(channel, ' ', '_') AS subject
  FROM chs),
edge AS (SELECT subject, min(object) AS ps FROM t WHERE pred = 'matchesObservedProperty' GROUP BY subject),
named AS (
  SELECT CASE WHEN e.ps IS NULL THEN k.channel
              ELSE coalesce((SELECT min(object) FROM t WHERE t.subject = e.ps AND pred = 'label'), k.channel) END AS name,
         CASE WHEN e.ps IS NULL THEN 'http://example.org/' || k.channel
              ELSE (SELECT min(object) FROM t WHERE t.subject = e.ps AND pred = 'definition') END AS definition,
         CASE WHEN e.ps IS NULL THEN k.channel
              ELSE (SELECT min(object) FROM t WHERE t.subject = e.ps AND pred = 'description') END AS description
  FROM keyed k LEFT JOIN edge e ON e.subject = k.subject),
props AS (
  SELECT name, definition, description FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY definition NULLS FIRST, description NULLS FIRST) AS rn
    FROM named) WHERE rn = 1),
station_channels AS (
  SELECT DISTINCT provider, station_key FROM channel_headers WHERE name <> '' AND name <> 'TIMESTAMP')
SELECT DISTINCT * FROM (
  SELECT provider || ':' || station_key AS subject, 'long_value' AS rule, 'warning' AS severity FROM things
  WHERE length(name) > 255 OR length(description) > 255
  UNION ALL
  SELECT name, 'long_value', 'warning' FROM props WHERE length(name) > 255 OR length(description) > 255
  UNION ALL
  SELECT name, 'empty_field', 'warning' FROM props WHERE name = '' OR description = '' OR definition = ''
  UNION ALL
  SELECT provider || ':' || station_key, 'no_coordinates', 'error' FROM latest WHERE latitude IS NULL OR longitude IS NULL
  UNION ALL
  SELECT l.provider || ':' || l.station_key, 'no_metadata', 'error' FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM station_channels c WHERE c.provider = l.provider AND c.station_key = l.station_key))
