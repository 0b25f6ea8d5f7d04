-- Every log row, repeats included (the order within a station is checked separately).
SELECT obs_seq, provider, station_key, property, phenomenon_time, result FROM observation_log
