SELECT train_no, run_date, station_pos, station, delay_min, loaded_at,
    count(*) OVER stop AS n_source_rows
FROM delay_history
WINDOW stop AS (PARTITION BY train_no, run_date, station_pos)
QUALIFY row_number() OVER (stop ORDER BY loaded_at DESC, row_pos DESC) = 1
