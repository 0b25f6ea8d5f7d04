-- Every log row with the provider's missing-value text made null.
SELECT obs_seq, provider, property, phenomenon_time,
  CASE WHEN (provider IN ('toa5', 'toa5_archive') AND result = 'NAN')
         OR (provider = 'swob' AND result = 'MSNG')
         OR (provider = 'energy_workbook' AND result = '- - -')
         OR (provider = 'hobo_portal' AND result = '')
       THEN NULL ELSE result END AS result
FROM observation_log
