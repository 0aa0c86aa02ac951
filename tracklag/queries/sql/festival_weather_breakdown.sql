-- uses: runs_with_weather, distinct_trains
SELECT category, day_kind, weather_kind, count(*) AS n_runs, avg(final_delay) AS mean_delay,
    avg((final_delay > 15)::INT) AS late_share
FROM (
    SELECT final_delay, coalesce(category, '(unlisted)') AS category,
        CASE WHEN is_festival THEN 'festival' ELSE 'ordinary' END AS day_kind,
        CASE WHEN precipitation_sum IS NULL THEN 'unknown'
            WHEN precipitation_sum > 0 THEN 'wet' ELSE 'dry' END AS weather_kind
    FROM runs_with_weather LEFT JOIN distinct_trains USING (train_no)
)
GROUP BY CUBE (category, day_kind, weather_kind)
HAVING n_runs > 0
