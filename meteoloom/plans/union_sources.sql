-- Long rows of every logger, archive and portal document, no dedup, sentinels kept;
-- times as each reader parses them (+00:00, -07:00 and -06:00 when a station has no offset).
SELECT * FROM (
SELECT * FROM (
WITH docs AS (
  SELECT doc_id, provider, station_key, uri, byte_offset, fetched_at, content, lines,
         regexp_extract(lines[1], '^"?([^",\t\r\n]*)', 1) = 'TOA5' AS whole,
         coalesce(length(lines[1]) - length(replace(lines[1], chr(9), ''))
                  > length(lines[1]) - length(replace(lines[1], ',', '')), false) AS tabbed
  FROM (SELECT *, CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
        FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM raw_documents
              WHERE provider IN ('toa5')))),
saved AS (SELECT uri, any_value(headers) AS headers FROM source_files GROUP BY uri),
offs AS (
  SELECT station_key, utc_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key ORDER BY updated_at DESC, station_id DESC) AS rn
    FROM weather_stations WHERE provider = 'toa5') WHERE rn = 1),
named AS (
  SELECT d.*, CASE WHEN d.whole THEN list_transform(CASE WHEN d.tabbed THEN string_split(d.lines[2], chr(9))
                     ELSE regexp_extract_all(d.lines[2], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) ELSE s.headers END AS names
  FROM docs d LEFT JOIN saved s ON s.uri = d.uri ),
rows AS (
  SELECT n.doc_id, n.provider, n.station_key, n.fetched_at, n.byte_offset, n.names, u.idx AS line_no,
         list_transform(CASE WHEN n.tabbed THEN string_split(u.line, chr(9))
                     ELSE regexp_extract_all(u.line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) AS all_cells
  FROM named n, unnest(n.lines) WITH ORDINALITY AS u(line, idx)
  WHERE NOT n.whole OR u.idx >= 5),
timed AS (
  SELECT r.*, CAST(try_strptime(r.all_cells[1] || ' ' || coalesce(o.utc_offset, '+00:00'), ['%Y-%m-%d %H:%M:%S %z', '%Y-%m-%d %H:%M %z']) AS TIMESTAMP) AS ts
  FROM rows r LEFT JOIN offs o ON o.station_key = r.station_key)
SELECT doc_id, line_no, provider, station_key, names[p + 1] AS property, ts AS phenomenon_time,
       all_cells[p + 1] AS result
FROM timed, unnest(generate_series(1, len(names) - 1)) AS g(p)
WHERE len(names) > 1)
UNION ALL
SELECT * FROM (
WITH docs AS (
  SELECT doc_id, provider, station_key, uri, byte_offset, fetched_at, content, lines,
         regexp_extract(lines[1], '^"?([^",\t\r\n]*)', 1) = 'TOA5' AS whole,
         coalesce(length(lines[1]) - length(replace(lines[1], chr(9), ''))
                  > length(lines[1]) - length(replace(lines[1], ',', '')), false) AS tabbed
  FROM (SELECT *, CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
        FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM raw_documents
              WHERE provider IN ('toa5_archive')))),
saved AS (SELECT uri, any_value(headers) AS headers FROM source_files GROUP BY uri),
offs AS (
  SELECT station_key, utc_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key ORDER BY updated_at DESC, station_id DESC) AS rn
    FROM weather_stations WHERE provider = 'toa5_archive') WHERE rn = 1),
named AS (
  SELECT d.*, CASE WHEN d.whole THEN list_transform(CASE WHEN d.tabbed THEN string_split(d.lines[2], chr(9))
                     ELSE regexp_extract_all(d.lines[2], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) END AS names
  FROM docs d LEFT JOIN saved s ON s.uri = d.uri ),
rows AS (
  SELECT n.doc_id, n.provider, n.station_key, n.fetched_at, n.byte_offset, n.names, u.idx AS line_no,
         list_transform(CASE WHEN n.tabbed THEN string_split(u.line, chr(9))
                     ELSE regexp_extract_all(u.line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) AS all_cells
  FROM named n, unnest(n.lines) WITH ORDINALITY AS u(line, idx)
  WHERE NOT n.whole OR u.idx >= 5),
timed AS (
  SELECT r.*, CAST(try_strptime(r.all_cells[1] || ' ' || coalesce(o.utc_offset, '-07:00'), ['%Y-%m-%d %H:%M:%S %z', '%Y-%m-%d %H:%M %z']) AS TIMESTAMP) AS ts
  FROM rows r LEFT JOIN offs o ON o.station_key = r.station_key)
SELECT doc_id, line_no, provider, station_key, names[p + 1] AS property, ts AS phenomenon_time,
       all_cells[p + 1] AS result
FROM timed, unnest(generate_series(1, len(names) - 1)) AS g(p)
WHERE len(names) > 1)
UNION ALL
SELECT * FROM (
WITH docs AS (
  SELECT doc_id, station_key, uri, byte_offset, fetched_at,
         CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
  FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM raw_documents
        WHERE provider = 'hobo_portal' AND ends_with(uri, '.txt'))),
saved AS (SELECT uri, any_value(headers) AS headers FROM source_files GROUP BY uri),
named AS (
  SELECT d.*, CASE WHEN d.byte_offset = 0 THEN
                CASE WHEN string_split(d.lines[3], chr(9))[-1] = ''
                     THEN string_split(d.lines[3], chr(9))[1:len(string_split(d.lines[3], chr(9))) - 1]
                     ELSE string_split(d.lines[3], chr(9)) END
              ELSE s.headers END AS names
  FROM docs d LEFT JOIN saved s ON s.uri = d.uri),
offs AS (
  SELECT station_key, utc_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key ORDER BY updated_at DESC, station_id DESC) AS rn
    FROM weather_stations WHERE provider = 'hobo_portal') WHERE rn = 1),
lines AS (
  SELECT n.doc_id, n.station_key, n.byte_offset, n.fetched_at, n.names, u.idx AS line_no,
         CASE WHEN string_split(u.line, chr(9))[-1] = ''
              THEN string_split(u.line, chr(9))[1:len(string_split(u.line, chr(9))) - 1]
              ELSE string_split(u.line, chr(9)) END AS all_cells
  FROM named n, unnest(n.lines) WITH ORDINALITY AS u(line, idx)
  WHERE n.byte_offset > 0 OR u.idx >= 5),
timed AS (
  SELECT l.*, CAST(try_strptime(l.all_cells[1] || ' ' || coalesce(o.utc_offset, '-06:00'),
                                '%m/%d/%y %H:%M:%S %z') AS TIMESTAMP) AS ts
  FROM lines l LEFT JOIN offs o ON o.station_key = l.station_key)
SELECT doc_id, line_no, 'hobo_portal' AS provider, station_key, names[p + 1] AS property, ts AS phenomenon_time,
       all_cells[p + 1] AS result
FROM timed, unnest(generate_series(1, len(names) - 1)) AS g(p)
WHERE ts IS NOT NULL AND len(names) > 1)
) WHERE property IS NOT NULL
