-- uses: delays_with_weather
WITH reports AS (
    SELECT station_pos, delay_min > 15 AS late,
        CASE WHEN precipitation_sum IS NULL THEN 'unknown' WHEN precipitation_sum > 0 THEN 'wet'
            ELSE 'dry' END AS weather_kind,
        lag(delay_min > 15, 1, false) OVER run AS was_late,
        min(station_pos) FILTER (delay_min <= 15)
            OVER (run ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovery,
        max(station_pos) OVER (PARTITION BY train_no, run_date) AS last_report
    FROM delays_with_weather WHERE delay_min IS NOT NULL
    WINDOW run AS (PARTITION BY train_no, run_date ORDER BY station_pos)
), lengths AS (
    SELECT weather_kind, coalesce(recovery, last_report) - station_pos AS n_stops,
        count(recovery) AS n_recovered, count(*) - count(recovery) AS n_censored
    FROM reports WHERE late AND NOT was_late GROUP BY ALL
), risks AS (
    SELECT *, (sum(n_recovered + n_censored)
        OVER (PARTITION BY weather_kind ORDER BY n_stops DESC))::BIGINT AS n_at_risk
    FROM lengths
)
SELECT weather_kind, n_stops, n_at_risk, n_recovered, n_censored,
    product(1 - n_recovered / n_at_risk) OVER (PARTITION BY weather_kind ORDER BY n_stops) AS still_late
FROM risks
