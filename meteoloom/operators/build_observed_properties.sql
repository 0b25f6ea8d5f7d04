-- ObservedProperties by resulting name: canonical when mapped, else the raw name.
WITH t AS (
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
  FROM keyed k LEFT JOIN edge e ON e.subject = k.subject)
SELECT name, definition, description FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY definition NULLS FIRST, description NULLS FIRST) AS rn FROM named)
WHERE rn = 1
