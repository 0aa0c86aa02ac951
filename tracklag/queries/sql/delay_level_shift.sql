-- uses: final_delays
SELECT * EXCLUDE (squared_error)
FROM (
    SELECT train_no, run_date AS shift_date,
        count(*) OVER earlier AS n_before, count(*) OVER later AS n_after,
        avg(final_delay) OVER earlier AS mean_before, avg(final_delay) OVER later AS mean_after,
        n_before * var_pop(final_delay) OVER earlier + n_after * var_pop(final_delay) OVER later
            AS squared_error
    FROM final_delays
    WINDOW train AS (PARTITION BY train_no ORDER BY run_date),
        earlier AS (train ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (train ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
WHERE n_before >= 20 AND n_after >= 20
QUALIFY row_number() OVER (PARTITION BY train_no ORDER BY round(squared_error, 6), shift_date) = 1
