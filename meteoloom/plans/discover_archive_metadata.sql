-- Archive stations' merged channel lists (files by uri), last file's details and provider defaults.
WITH docs AS (
  SELECT doc_id, provider, station_key, uri, fetched_at, lines,
         regexp_extract(lines[1], '^"?([^",\t\r\n]*)', 1) = 'TOA5' AS whole,
         coalesce(length(lines[1]) - length(replace(lines[1], chr(9), ''))
                  > length(lines[1]) - length(replace(lines[1], ',', '')), false) AS tabbed
  FROM (SELECT *, CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
        FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM raw_documents
              WHERE provider = 'toa5_archive'))),
cells AS (
  SELECT *, list_transform(list_transform([lines[1], lines[2], lines[3], lines[4]],
              lambda l: CASE WHEN tabbed THEN string_split(l, chr(9))
                             ELSE regexp_extract_all(l, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END),
              lambda cs: list_transform(cs, lambda c: CASE WHEN regexp_matches(c, '^".*"$')
                                                          THEN replace(c[2:-2], '""', '"') ELSE c END)) AS h
  FROM docs WHERE whole),
file_keys AS (SELECT uri, min(fetched_at) AS first_fetch FROM cells GROUP BY uri),
cols AS (
  SELECT c.provider, c.station_key, c.uri, NULL AS file_key, p - 2 AS col,
         c.h[2][p] AS channel, coalesce(c.h[3][p], '') AS units, coalesce(c.h[4][p], '') AS process
  FROM cells c JOIN file_keys k ON k.uri = c.uri,
       unnest(generate_series(2, greatest(len(c.h[2]), len(c.h[3]), len(c.h[4])))) AS g(p)),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key, channel ORDER BY file_key, uri, col) AS rn
    FROM cols WHERE channel <> 'TIMESTAMP' AND channel <> '') WHERE rn = 1),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY provider, station_key ORDER BY file_key, uri, col) - 1 AS INTEGER) AS ordinal
  FROM firsts),
attrs AS (
  SELECT provider, station_key, h[1][2] AS station_name, h[1][3] AS logger_model, h[1][4] AS serial_number,
         h[1][6] AS program
  FROM (SELECT *, row_number() OVER (PARTITION BY provider, station_key ORDER BY fetched_at DESC, doc_id DESC) AS rn
        FROM cells) WHERE rn = 1)
SELECT r.provider, r.station_key, r.ordinal, r.channel, r.units, r.process, a.logger_model, a.serial_number, a.program,
       61.02741 AS latitude, -138.41071 AS longitude, '-07:00' AS utc_offset
FROM ranked r JOIN attrs a ON a.provider = r.provider AND a.station_key = r.station_key
