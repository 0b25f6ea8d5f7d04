-- Archive logger bodies as deduplicated UTC observations (last written wins).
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
  SELECT d.*, list_transform(CASE WHEN d.tabbed THEN string_split(d.lines[2], chr(9))
                     ELSE regexp_extract_all(d.lines[2], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) AS names
  FROM docs d LEFT JOIN saved s ON s.uri = d.uri WHERE d.whole),
rows AS (
  SELECT n.doc_id, n.provider, n.station_key, n.fetched_at, n.byte_offset, n.names, u.idx AS line_no,
         list_transform(CASE WHEN n.tabbed THEN string_split(u.line, chr(9))
                     ELSE regexp_extract_all(u.line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) AS all_cells
  FROM named n, unnest(n.lines) WITH ORDINALITY AS u(line, idx)
  WHERE NOT n.whole OR u.idx >= 5),
timed AS (
  SELECT r.*, CAST(try_strptime(r.all_cells[1] || ' ' || coalesce(o.utc_offset, '-07:00'), ['%Y-%m-%d %H:%M:%S %z', '%Y-%m-%d %H:%M %z']) AS TIMESTAMP) AS ts
  FROM rows r LEFT JOIN offs o ON o.station_key = r.station_key),
cells AS (
  SELECT provider, station_key, names[p + 1] AS property, ts AS phenomenon_time,
         CASE WHEN all_cells[p + 1] = 'NAN' THEN NULL ELSE all_cells[p + 1] END AS result,
         fetched_at, byte_offset, line_no, doc_id, p
  FROM timed, unnest(generate_series(1, len(names) - 1)) AS g(p)
  WHERE ts IS NOT NULL AND len(names) > 1)
SELECT provider, station_key, property, phenomenon_time, result FROM (
  SELECT *, row_number() OVER (PARTITION BY provider, station_key, property, phenomenon_time
                               ORDER BY fetched_at DESC, byte_offset DESC, line_no DESC, doc_id DESC, p DESC) AS rn
  FROM cells WHERE property <> 'TIMESTAMP') WHERE rn = 1
