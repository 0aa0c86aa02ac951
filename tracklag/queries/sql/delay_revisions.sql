SELECT train_no, run_date, station_pos,
    first(delay_min ORDER BY loaded_at, row_pos) AS first_delay,
    last(delay_min ORDER BY loaded_at, row_pos) AS last_delay,
    max(loaded_at) AS last_loaded_at, count(*) AS n_versions,
    CASE WHEN first_delay IS NULL THEN 'filled'
        WHEN last_delay IS NULL THEN 'withdrawn' ELSE 'changed' END AS revision
FROM (SELECT DISTINCT * FROM delay_history)
GROUP BY train_no, run_date, station_pos
HAVING first_delay IS DISTINCT FROM last_delay
