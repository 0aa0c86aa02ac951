-- uses: delays_with_weather, distinct_trains
SELECT category,
    count(*) FILTER (precipitation_sum > 0) AS n_wet,
    count(*) FILTER (precipitation_sum <= 0) AS n_dry,
    avg(delay_min) FILTER (precipitation_sum > 0) AS wet_mean,
    avg(delay_min) FILTER (precipitation_sum <= 0) AS dry_mean,
    CASE WHEN count(DISTINCT delay_min) > 1 AND count(DISTINCT precipitation_sum) > 1
        THEN corr(delay_min, precipitation_sum) END AS correlation
FROM delays_with_weather LEFT JOIN distinct_trains USING (train_no)
WHERE delay_min IS NOT NULL AND precipitation_sum IS NOT NULL
GROUP BY category
