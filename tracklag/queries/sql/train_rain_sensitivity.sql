-- uses: runs_with_weather
SELECT train_no, count(*) AS n_runs,
    regr_slope(final_delay, precipitation_sum) AS slope,
    regr_intercept(final_delay, precipitation_sum) AS intercept,
    CASE WHEN count(DISTINCT final_delay) > 1 THEN regr_r2(final_delay, precipitation_sum) END
        AS r_squared
FROM runs_with_weather
WHERE precipitation_sum IS NOT NULL
GROUP BY train_no
HAVING n_runs >= 30 AND count(DISTINCT precipitation_sum) > 1
