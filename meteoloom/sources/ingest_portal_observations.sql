-- Portal TSV files as deduplicated UTC observations: columns named by line 3
-- (or the file's saved header for a fragment), kept when a station channel
-- is contained in the name (longest first), the empty string missing, the
-- last written row winning.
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
  FROM lines l LEFT JOIN offs o ON o.station_key = l.station_key),
cells AS (
  SELECT station_key, names[p + 1] AS property, ts AS phenomenon_time,
         CASE WHEN all_cells[p + 1] = '' THEN NULL ELSE all_cells[p + 1] END AS result,
         fetched_at, byte_offset, line_no, doc_id, p
  FROM timed, unnest(generate_series(1, len(names) - 1)) AS g(p)
  WHERE ts IS NOT NULL AND len(names) > 1),
chs AS (
  SELECT station_key, name, min(file_ordinal) AS f FROM channel_headers
  WHERE provider = 'hobo_portal' AND name <> '' AND name <> 'TIMESTAMP' GROUP BY station_key, name),
props AS (SELECT DISTINCT station_key, property FROM cells WHERE property IS NOT NULL),
matched AS (
  SELECT DISTINCT p.station_key, p.property FROM props p JOIN chs c
    ON c.station_key = p.station_key AND contains(p.property, c.name))
SELECT 'hobo_portal' AS provider, station_key, property, phenomenon_time, result FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.station_key, c.property, c.phenomenon_time
                                 ORDER BY fetched_at DESC, byte_offset DESC, line_no DESC, doc_id DESC, p DESC) AS rn
  FROM cells c JOIN matched m ON m.station_key = c.station_key AND m.property = c.property) WHERE rn = 1
