-- Latest-bulletin URL per registry station (first row wins); unknown types left out.
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iata_id ORDER BY line_no) AS rn
                 FROM station_registry) WHERE rn = 1),
typed AS (
  SELECT iata_id, CASE WHEN auto_man IN ('AUTO', 'Auto', 'Manned/Auto') THEN 'AUTO'
                       WHEN auto_man IN ('MAN', 'Manned') THEN 'MAN' END AS station_type
  FROM firsts)
SELECT iata_id, station_type,
       'https://swob.example.org/latest/' || iata_id || '-' || station_type || '-swob.xml' AS url
FROM typed WHERE station_type IS NOT NULL
