-- Listed data files with their name, modified time and current length.
SELECT file_id, provider, station_key, uri,
       regexp_extract(uri, '[^/]*$') AS filename, file_ordinal,
       listed_modified AS modified, listed_length AS length
FROM source_files WHERE listed_length IS NOT NULL
