-- Logger details of each station's latest whole file.
WITH docs AS (
  SELECT doc_id, provider, station_key, fetched_at, content,
         split_part(content, chr(10), 1) AS line1
  FROM raw_documents WHERE provider IN ('toa5', 'toa5_archive')),
whole AS (
  SELECT *, list_transform(CASE WHEN length(line1) - length(replace(line1, chr(9), '')) > length(line1) - length(replace(line1, ',', ''))
                                THEN string_split(rtrim(line1, chr(13)), chr(9))
                                ELSE regexp_extract_all(rtrim(line1, chr(13)), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
            lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) AS f
  FROM docs WHERE regexp_extract(line1, '^"?([^",\t\r\n]*)', 1) = 'TOA5')
SELECT provider, station_key, f[2] AS station_name, f[3] AS logger_model, f[4] AS serial_number, f[6] AS program
FROM (SELECT *, row_number() OVER (PARTITION BY provider, station_key ORDER BY fetched_at DESC, doc_id DESC) AS rn
      FROM whole) WHERE rn = 1
