SELECT * EXCLUDE (loaded_at)
FROM train_weather
QUALIFY row_number() OVER (PARTITION BY train_no, obs_date ORDER BY loaded_at DESC) = 1
