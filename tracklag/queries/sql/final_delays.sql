-- uses: current_delays
SELECT train_no, run_date, delay_min AS final_delay
FROM current_delays
WHERE delay_min IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY train_no, run_date ORDER BY station_pos DESC) = 1
