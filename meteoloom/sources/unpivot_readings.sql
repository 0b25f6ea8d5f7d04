-- Live logger reading rows in long form: each cell named by its position in
-- header line 2, or in the file's saved header for a fragment.
WITH docs AS (
  SELECT doc_id, provider, station_key, uri, byte_offset, content, lines,
         regexp_extract(lines[1], '^"?([^",\t\r\n]*)', 1) = 'TOA5' AS whole,
         coalesce(length(lines[1]) - length(replace(lines[1], chr(9), ''))
                  > length(lines[1]) - length(replace(lines[1], ',', '')), false) AS tabbed
  FROM (SELECT *, CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
        FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM raw_documents
              WHERE provider IN ('toa5')))),
saved AS (SELECT uri, any_value(headers) AS headers FROM source_files GROUP BY uri),
named AS (
  SELECT d.*, CASE WHEN d.whole THEN list_transform(CASE WHEN d.tabbed THEN string_split(d.lines[2], chr(9))
                     ELSE regexp_extract_all(d.lines[2], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) ELSE s.headers END AS names
  FROM docs d LEFT JOIN saved s ON s.uri = d.uri),
rows AS (
  SELECT n.doc_id, n.names, u.idx AS line_no, list_transform(CASE WHEN n.tabbed THEN string_split(u.line, chr(9))
                     ELSE regexp_extract_all(u.line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) AS all_cells
  FROM named n, unnest(n.lines) WITH ORDINALITY AS u(line, idx)
  WHERE NOT n.whole OR u.idx >= 5)
SELECT doc_id, line_no, CAST(p AS INTEGER) AS position, names[p + 1] AS property, all_cells[p + 1] AS result
FROM rows, unnest(generate_series(1, len(names) - 1)) AS g(p)
WHERE len(names) > 1
