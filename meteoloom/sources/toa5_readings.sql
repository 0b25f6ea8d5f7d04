-- Reading rows of live logger bodies: line number, local time text and the
-- other cells, header lines of whole files skipped.
WITH docs AS (
  SELECT doc_id, provider, station_key, uri, byte_offset, content, lines,
         regexp_extract(lines[1], '^"?([^",\t\r\n]*)', 1) = 'TOA5' AS whole,
         coalesce(length(lines[1]) - length(replace(lines[1], chr(9), ''))
                  > length(lines[1]) - length(replace(lines[1], ',', '')), false) AS tabbed
  FROM (SELECT *, CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
        FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM raw_documents
              WHERE provider IN ('toa5')))),
lines AS (
  SELECT d.doc_id, d.provider, d.station_key, u.idx AS line_no, list_transform(CASE WHEN d.tabbed THEN string_split(u.line, chr(9))
                     ELSE regexp_extract_all(u.line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) AS all_cells
  FROM docs d, unnest(d.lines) WITH ORDINALITY AS u(line, idx)
  WHERE NOT d.whole OR u.idx >= 5)
SELECT doc_id, line_no, provider, station_key, all_cells[1] AS local_time,
       all_cells[2:len(all_cells)] AS cells
FROM lines
