-- Channels named in the header lines of whole logger bodies, timestamp column dropped.
WITH docs AS (
  SELECT doc_id, provider, station_key, uri, byte_offset, content, lines,
         regexp_extract(lines[1], '^"?([^",\t\r\n]*)', 1) = 'TOA5' AS whole,
         coalesce(length(lines[1]) - length(replace(lines[1], chr(9), ''))
                  > length(lines[1]) - length(replace(lines[1], ',', '')), false) AS tabbed
  FROM (SELECT *, CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
        FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM raw_documents
              WHERE provider IN ('toa5', 'toa5_archive')))),
h AS (
  SELECT doc_id, provider, station_key,
         list_transform(CASE WHEN tabbed THEN string_split(lines[2], chr(9))
                     ELSE regexp_extract_all(lines[2], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) AS names, list_transform(CASE WHEN tabbed THEN string_split(lines[3], chr(9))
                     ELSE regexp_extract_all(lines[3], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) AS units, list_transform(CASE WHEN tabbed THEN string_split(lines[4], chr(9))
                     ELSE regexp_extract_all(lines[4], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) AS process
  FROM docs WHERE whole)
SELECT doc_id, provider, station_key, CAST(p - 2 AS INTEGER) AS ordinal, names[p] AS name,
       coalesce(units[p], '') AS units, coalesce(process[p], '') AS process
FROM h, unnest(generate_series(2, greatest(len(names), len(units), len(process)))) AS g(p)
