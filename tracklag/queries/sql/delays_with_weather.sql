-- uses: current_delays, current_weather
SELECT d.*, w.train_no IS NOT NULL AS has_weather, w.* EXCLUDE (train_no, obs_date)
FROM current_delays d
LEFT JOIN current_weather w ON w.train_no = d.train_no AND w.obs_date = d.run_date
