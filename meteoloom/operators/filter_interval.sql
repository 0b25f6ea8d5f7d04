-- Log rows (repeats included) inside the closed report week.
SELECT obs_seq, provider, station_key, property, phenomenon_time, result, batch_id
FROM observation_log
WHERE phenomenon_time BETWEEN TIMESTAMPTZ '2024-01-08 00:00:00+00' AND TIMESTAMPTZ '2024-01-15 00:00:00+00'
