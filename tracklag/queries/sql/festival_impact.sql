-- uses: current_delays
SELECT train_no, count(*) FILTER (inside) AS n_inside, count(*) FILTER (NOT inside) AS n_outside,
    avg(delay_min) FILTER (inside) AS inside_mean,
    avg(delay_min) FILTER (NOT inside) AS outside_mean
FROM (
    SELECT *, EXISTS (FROM festivals WHERE run_date BETWEEN start_date AND end_date) AS inside
    FROM current_delays WHERE delay_min IS NOT NULL
)
GROUP BY train_no
