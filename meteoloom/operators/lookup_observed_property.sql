-- Canonical observed property of each (provider, channel) through its source subject.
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
edge AS (SELECT subject, min(object) AS ps FROM t WHERE pred = 'matchesObservedProperty' GROUP BY subject)
SELECT k.provider, k.channel,
       (SELECT min(object) FROM t WHERE t.subject = e.ps AND pred = 'label') AS label,
       (SELECT min(object) FROM t WHERE t.subject = e.ps AND pred = 'definition') AS definition,
       (SELECT min(object) FROM t WHERE t.subject = e.ps AND pred = 'description') AS description
FROM keyed k LEFT JOIN edge e ON e.subject = k.subject
