-- uses: final_delays, current_weather
SELECT r.*, w.* EXCLUDE (train_no, obs_date),
    EXISTS (FROM festivals WHERE r.run_date BETWEEN start_date AND end_date) AS is_festival
FROM final_delays r
LEFT JOIN current_weather w ON w.train_no = r.train_no AND w.obs_date = r.run_date
