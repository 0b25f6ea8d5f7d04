-- Read plan per data file from its saved cursor and its listed length.
SELECT file_id, uri, action,
       CASE action WHEN 'full' THEN 0 WHEN 'partial' THEN last_length END AS offset,
       CASE WHEN action IN ('full', 'partial') THEN listed_length ELSE last_length END AS new_cursor
FROM (
  SELECT *, CASE
      WHEN last_length IS NULL THEN 'full'
      WHEN listed_length IS NULL THEN 'skip'
      WHEN listed_length < last_length THEN 'full'
      WHEN listed_length = last_length THEN 'skip'
      ELSE 'partial' END AS action
  FROM source_files)
