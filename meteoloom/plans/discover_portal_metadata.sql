-- Portal stations' channels from the latest page of each station, in page
-- order, with units, serial, and the transceiver and logger ids.
WITH pages AS (
  SELECT doc_id, station_key, fetched_at,
         regexp_split_to_array(replace(replace(content, '&nbsp;', ' '), chr(160), ' '), '(?i)<br\s*/?>|\r?\n') AS parts
  FROM raw_documents WHERE provider = 'hobo_portal' AND contains(uri, 'station.php')),
items AS (
  SELECT doc_id, station_key, fetched_at, u.idx - 1 AS item_no, trim(u.raw) AS item
  FROM pages, unnest(parts) WITH ORDINALITY AS u(raw, idx)),
headed AS (
  SELECT *, CASE WHEN starts_with(regexp_extract(item, '(?i)^<a\s[^>]*>(.*)</a>$', 1), '-')
                 THEN substr(regexp_extract(item, '(?i)^<a\s[^>]*>(.*)</a>$', 1), 2) END AS header
  FROM items),
numbered AS (
  SELECT *, sum(CASE WHEN header IS NOT NULL AND header <> 'Sensors' THEN 1 ELSE 0 END) OVER w - 1 AS section
  FROM headed
  WINDOW w AS (PARTITION BY doc_id ORDER BY item_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
sections AS (
  SELECT doc_id, station_key, fetched_at, section AS ordinal, header AS name,
         CASE header WHEN 'Transceiver' THEN 'transceiver' WHEN 'Logger' THEN 'logger' ELSE 'sensor' END AS kind
  FROM numbered WHERE header IS NOT NULL AND header <> 'Sensors'),
kv AS (
  SELECT doc_id, section AS ordinal, trim(split_part(item, ': ', 1)) AS key,
         arg_max(trim(substr(item, strpos(item, ': ') + 2)), item_no) AS value
  FROM numbered WHERE header IS NULL AND section >= 0 AND contains(item, ': ')
  GROUP BY doc_id, section, trim(split_part(item, ': ', 1))),
attrs AS (
  SELECT doc_id, ordinal, map(list(key ORDER BY key), list(value ORDER BY key)) AS attributes
  FROM kv GROUP BY doc_id, ordinal),
latest AS (
  SELECT station_key, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id FROM sections GROUP BY station_key),
devices AS (
  SELECT s.doc_id,
         max(CASE WHEN s.kind = 'transceiver' THEN a.attributes['ID'] END) AS transceiver_id,
         max(CASE WHEN s.kind = 'logger' THEN a.attributes['Serial number'] END) AS logger_serial
  FROM sections s LEFT JOIN attrs a ON a.doc_id = s.doc_id AND a.ordinal = s.ordinal GROUP BY s.doc_id),
sensors AS (
  SELECT s.*, a.attributes,
         row_number() OVER (PARTITION BY s.doc_id ORDER BY s.ordinal) - 1 AS channel_ordinal
  FROM sections s JOIN latest l ON l.doc_id = s.doc_id
  LEFT JOIN attrs a ON a.doc_id = s.doc_id AND a.ordinal = s.ordinal
  WHERE s.kind = 'sensor')
SELECT 'hobo_portal' AS provider, c.station_key, CAST(c.channel_ordinal AS INTEGER) AS ordinal, c.name AS channel,
       c.attributes['Units'] AS units, c.attributes['Serial number'] AS serial, d.transceiver_id, d.logger_serial
FROM sensors c LEFT JOIN devices d ON d.doc_id = c.doc_id
