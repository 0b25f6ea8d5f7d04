-- Reading rows of portal TSV files with UTC times at the station's offset
-- (-06:00 when unknown); lines whose time does not parse are left out.
WITH docs AS (
  SELECT doc_id, station_key, byte_offset,
         CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
  FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM raw_documents
        WHERE provider = 'hobo_portal' AND ends_with(uri, '.txt'))),
offs AS (
  SELECT station_key, utc_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, station_key ORDER BY updated_at DESC, station_id DESC) AS rn
    FROM weather_stations WHERE provider = 'hobo_portal') WHERE rn = 1),
lines AS (
  SELECT d.doc_id, d.station_key, u.idx AS line_no,
         CASE WHEN len(string_split(u.line, chr(9))) > 0 AND string_split(u.line, chr(9))[-1] = ''
              THEN string_split(u.line, chr(9))[1:len(string_split(u.line, chr(9))) - 1]
              ELSE string_split(u.line, chr(9)) END AS all_cells
  FROM docs d, unnest(d.lines) WITH ORDINALITY AS u(line, idx)
  WHERE d.byte_offset > 0 OR u.idx >= 5),
timed AS (
  SELECT l.*, CAST(try_strptime(l.all_cells[1] || ' ' || coalesce(o.utc_offset, '-06:00'),
                                '%m/%d/%y %H:%M:%S %z') AS TIMESTAMP) AS utc_time
  FROM lines l LEFT JOIN offs o ON o.station_key = l.station_key)
SELECT doc_id, line_no, station_key, all_cells[1] AS local_time, utc_time, all_cells[2:len(all_cells)] AS cells
FROM timed WHERE utc_time IS NOT NULL
