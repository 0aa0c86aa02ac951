SELECT train_no, run_date, station_pos, station, delay_min
FROM delay_history
QUALIFY row_number() OVER (
    PARTITION BY train_no, run_date, station_pos ORDER BY loaded_at DESC, row_pos DESC) = 1
