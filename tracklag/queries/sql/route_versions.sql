-- uses: current_delays
WITH runs AS (
    SELECT train_no, run_date, list(station ORDER BY station_pos) AS route
    FROM current_delays GROUP BY train_no, run_date
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY train_no ORDER BY run_date)
        - row_number() OVER (PARTITION BY train_no, route ORDER BY run_date) AS stretch
    FROM runs
)
SELECT train_no, (row_number() OVER in_order)::INT AS version_no, route,
    min(run_date) AS valid_from, lead(min(run_date)) OVER in_order AS valid_to, count(*) AS n_runs
FROM stretches
GROUP BY train_no, route, stretch
WINDOW in_order AS (PARTITION BY train_no ORDER BY min(run_date))
