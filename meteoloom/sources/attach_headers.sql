-- Cells of headerless fragments of logger and portal files, each named by
-- position from the header saved at the file's last full read.
WITH docs AS (
  SELECT doc_id, provider, uri,
         CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
  FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM raw_documents
        WHERE byte_offset > 0 AND provider IN ('toa5', 'hobo_portal'))),
saved AS (SELECT uri, any_value(headers) AS headers FROM source_files GROUP BY uri),
lines AS (
  SELECT d.doc_id, s.headers, u.idx AS line_no,
         CASE WHEN d.provider = 'hobo_portal' THEN
                CASE WHEN string_split(u.line, chr(9))[-1] = ''
                     THEN string_split(u.line, chr(9))[1:len(string_split(u.line, chr(9))) - 1]
                     ELSE string_split(u.line, chr(9)) END
              ELSE list_transform(regexp_extract_all(u.line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                     lambda c: CASE WHEN regexp_matches(c, '^".*"$') THEN replace(c[2:-2], '""', '"') ELSE c END)
         END AS cells
  FROM docs d LEFT JOIN saved s ON s.uri = d.uri, unnest(d.lines) WITH ORDINALITY AS u(line, idx))
SELECT doc_id, line_no, CAST(p - 1 AS INTEGER) AS position, headers[p] AS name, cells[p] AS cell
FROM lines, unnest(generate_series(2, len(cells))) AS g(p)
