-- Key-value items of portal station pages, each given to the nearest
-- section header above it (headers counted in page order from 0).
WITH pages AS (
  SELECT doc_id, station_key,
         regexp_split_to_array(replace(replace(content, '&nbsp;', ' '), chr(160), ' '), '(?i)<br\s*/?>|\r?\n') AS parts
  FROM raw_documents WHERE provider = 'hobo_portal' AND contains(uri, 'station.php')),
items AS (
  SELECT doc_id, station_key, u.idx - 1 AS item_no, trim(u.raw) AS item
  FROM pages, unnest(parts) WITH ORDINALITY AS u(raw, idx)),
headed AS (
  SELECT *, CASE WHEN starts_with(regexp_extract(item, '(?i)^<a\s[^>]*>(.*)</a>$', 1), '-')
                 THEN substr(regexp_extract(item, '(?i)^<a\s[^>]*>(.*)</a>$', 1), 2) END AS header
  FROM items),
numbered AS (
  SELECT *,
         sum(CASE WHEN header IS NOT NULL THEN 1 ELSE 0 END) OVER w - 1 AS section,
         last_value(header IGNORE NULLS) OVER w AS section_name
  FROM headed
  WINDOW w AS (PARTITION BY doc_id ORDER BY item_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT doc_id, item_no, CAST(section AS INTEGER) AS section, section_name,
       trim(split_part(item, ': ', 1)) AS key, trim(substr(item, strpos(item, ': ') + 2)) AS value
FROM numbered WHERE header IS NULL AND section >= 0 AND contains(item, ': ')
