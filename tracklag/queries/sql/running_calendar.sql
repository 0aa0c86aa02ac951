-- uses: final_delays, flatten_catalog
WITH dates AS (
    SELECT train_no, unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM final_delays GROUP BY train_no
), weekdays AS (
    SELECT train_no, isodow(run_date)::INT AS weekday, count(*) AS n_dates,
        count(final_delay) AS n_runs, 2 * count(final_delay) > count(*) AS regular
    FROM dates LEFT JOIN final_delays USING (train_no, run_date) GROUP BY ALL
), declared AS (
    SELECT train_no, CASE WHEN frequency = 'Daily' THEN 7 WHEN frequency = 'Weekly' THEN 1
        WHEN frequency SIMILAR TO '[1-7] days/week' THEN frequency[1]::INT END AS declared_per_week
    FROM flatten_catalog WHERE train_no IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY train_no ORDER BY catalog_id DESC, entry_pos DESC) = 1
)
SELECT train_no, sum(n_runs)::BIGINT AS n_running_days,
    coalesce(list(weekday ORDER BY weekday) FILTER (regular), []) AS weekdays,
    sum(if(regular, n_dates - n_runs, 0))::BIGINT AS n_missed,
    sum(if(regular, 0, n_runs))::BIGINT AS n_extra,
    declared_per_week, declared_per_week = count(*) FILTER (regular) AS frequency_matches
FROM weekdays LEFT JOIN declared USING (train_no)
GROUP BY train_no, declared_per_week
