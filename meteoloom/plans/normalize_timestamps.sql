-- Every distinct local time text of logger, archive and portal data lines and
-- of workbook rows, with its UTC instant at the station's offset (provider
-- default when unknown) and its ISO text.
WITH logger AS (
  SELECT provider, station_key, content,
         CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
  FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM raw_documents
        WHERE provider IN ('toa5', 'toa5_archive'))),
logger_flags AS (
  SELECT *, regexp_extract(lines[1], '^"?([^",\t\r\n]*)', 1) = 'TOA5' AS whole,
         coalesce(length(lines[1]) - length(replace(lines[1], chr(9), ''))
                  > length(lines[1]) - length(replace(lines[1], ',', '')), false) AS tabbed
  FROM logger),
logger_texts AS (
  SELECT provider, station_key,
         list_transform(CASE WHEN tabbed THEN string_split(u.line, chr(9))
                             ELSE regexp_extract_all(u.line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
           lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END)[1] AS local_text
  FROM logger_flags, unnest(lines) WITH ORDINALITY AS u(line, idx)
  WHERE NOT whole OR u.idx >= 5),
portal AS (
  SELECT provider, station_key, byte_offset,
         regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines
  FROM raw_documents WHERE provider = 'hobo_portal' AND ends_with(uri, '.txt')),
portal_texts AS (
  SELECT provider, station_key, split_part(u.line, chr(9), 1) AS local_text
  FROM portal, unnest(lines) WITH ORDINALITY AS u(line, idx)
  WHERE byte_offset > 0 OR u.idx >= 5),
wb AS (
  SELECT 'energy_workbook' AS provider, station_key,
         max(CASE WHEN col_idx = 0 THEN value END) || ' ' || max(CASE WHEN col_idx = 1 THEN value END) AS local_text
  FROM workbook_cells WHERE sheet = 'Summary' AND row_idx >= 2 AND col_idx IN (0, 1)
  GROUP BY uri, row_idx, station_key
  HAVING max(CASE WHEN col_idx = 0 THEN value END) IS NOT NULL AND max(CASE WHEN col_idx = 1 THEN value END) IS NOT NULL),
texts AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM logger_texts UNION ALL SELECT * FROM portal_texts UNION ALL SELECT * FROM wb)
  WHERE local_text IS NOT NULL AND local_text <> ''),
offs AS (
  SELECT provider, station_key,
         CASE WHEN regexp_matches(utc_offset, '^[+-][0-9]{2}:?[0-9]{2}$')
              THEN regexp_replace(utc_offset, '^([+-][0-9]{2}):?([0-9]{2})$', '\1:\2') END AS off
  FROM (SELECT *, row_number() OVER (PARTITION BY provider, station_key ORDER BY updated_at DESC, station_id DESC) AS rn
        FROM weather_stations) WHERE rn = 1),
parsed AS (
  SELECT t.provider, t.station_key, t.local_text,
         coalesce(o.off, CASE t.provider WHEN 'toa5_archive' THEN '-07:00' WHEN 'energy_workbook' THEN '-07:00'
                                         WHEN 'hobo_portal' THEN '-06:00' ELSE '+00:00' END) AS off
  FROM texts t LEFT JOIN offs o ON o.provider = t.provider AND o.station_key = t.station_key),
utc AS (
  SELECT provider, station_key, local_text, CAST(CASE
      WHEN provider IN ('toa5', 'toa5_archive')
        THEN try_strptime(local_text || ' ' || off, ['%Y-%m-%d %H:%M:%S %z', '%Y-%m-%d %H:%M %z'])
      WHEN provider = 'hobo_portal' THEN try_strptime(local_text || ' ' || off, '%m/%d/%y %H:%M:%S %z')
      WHEN provider = 'energy_workbook' THEN try_strptime(local_text || ' ' || off, '%m/%d/%Y %I:%M:%S %p %z')
    END AS TIMESTAMP) AS utc
  FROM parsed)
SELECT provider, station_key, local_text, utc, strftime(utc, '%Y-%m-%dT%H:%M:%S.%gZ') AS iso FROM utc
