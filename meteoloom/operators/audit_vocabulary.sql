-- Sources with several targets, and targets missing a required attribute.
WITH t AS (
  SELECT DISTINCT subject,
         CASE WHEN predicate = 'rdfs:label' THEN 'label' ELSE regexp_extract(predicate, '#([^#]+)$', 1) END AS pred,
         object
  FROM vocab_triples),
multi AS (
  SELECT subject, CASE pred WHEN 'matchesObservedProperty' THEN 'multiple_properties' ELSE 'multiple_units' END AS rule
  FROM t WHERE pred IN ('matchesObservedProperty', 'matchesUnitOfMeasurement')
  GROUP BY subject, pred HAVING count(DISTINCT object) > 1),
targets AS (
  SELECT DISTINCT object AS subject, CASE pred WHEN 'matchesObservedProperty' THEN 'property' ELSE 'unit' END AS kind
  FROM t WHERE pred IN ('matchesObservedProperty', 'matchesUnitOfMeasurement')),
required AS (
  SELECT subject, r.pred FROM targets
  JOIN (VALUES ('property', 'label'), ('property', 'definition'), ('property', 'description'),
               ('unit', 'label'), ('unit', 'symbol'), ('unit', 'definition')) AS r(kind, pred) USING (kind))
SELECT subject, rule FROM multi
UNION
SELECT q.subject, 'missing_' || q.pred AS rule FROM required q
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.subject = q.subject AND t.pred = q.pred)
