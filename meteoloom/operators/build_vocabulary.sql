-- One flat row per source property with its property and unit attributes.
WITH t AS (
  SELECT DISTINCT subject,
         CASE WHEN predicate = 'rdfs:label' THEN 'label' ELSE regexp_extract(predicate, '#([^#]+)$', 1) END AS pred,
         object
  FROM vocab_triples),
a AS (
  SELECT subject,
         min(object) FILTER (WHERE pred = 'label') AS label,
         min(object) FILTER (WHERE pred = 'definition') AS definition,
         min(object) FILTER (WHERE pred = 'description') AS description,
         min(object) FILTER (WHERE pred = 'symbol') AS symbol,
         min(object) FILTER (WHERE pred = 'observationType') AS observation_type
  FROM t GROUP BY subject),
e AS (
  SELECT subject,
         min(object) FILTER (WHERE pred = 'matchesObservedProperty') AS ps,
         min(object) FILTER (WHERE pred = 'matchesUnitOfMeasurement') AS us
  FROM t WHERE pred IN ('matchesObservedProperty', 'matchesUnitOfMeasurement') GROUP BY subject)
SELECT split_part(regexp_extract(e.subject, '#([^#]*)$', 1), ':', 1) AS namespace,
       substr(regexp_extract(e.subject, '#([^#]*)$', 1), strpos(regexp_extract(e.subject, '#([^#]*)$', 1), ':') + 1) AS source_property,
       p.label AS property_name, p.definition AS property_definition, p.description AS property_description,
       u.label AS unit_name, u.symbol AS unit_symbol, u.definition AS unit_definition, u.observation_type
FROM e LEFT JOIN a p ON p.subject = e.ps LEFT JOIN a u ON u.subject = e.us
