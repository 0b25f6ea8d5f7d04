-- Names repeated within one file of a station, with the largest repeat count.
SELECT provider, station_key, name, max(n) AS n
FROM (SELECT provider, station_key, uri, name, count(*) AS n
      FROM channel_headers WHERE name <> ''
      GROUP BY provider, station_key, uri, name HAVING count(*) > 1)
GROUP BY provider, station_key, name
