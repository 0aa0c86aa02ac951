-- uses: current_delays
SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY mean_delay DESC, station)::INT AS place,
    station, n_calls, mean_delay
FROM (
    SELECT station, date_trunc('month', run_date)::DATE AS month_start,
        count(delay_min) AS n_calls, sum(delay_min) / count(delay_min) AS mean_delay
    FROM current_delays GROUP BY ALL
)
WHERE n_calls >= 10
QUALIFY place <= 10
