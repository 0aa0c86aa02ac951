-- uses: movements, final_delays
WITH links AS (
    SELECT DISTINCT train_no, list_sort([from_station, to_station]) AS link
    FROM movements WHERE from_station <> to_station
), pairs AS (
    SELECT DISTINCT a.train_no AS train_a, b.train_no AS train_b
    FROM links a JOIN links b ON a.link = b.link AND a.train_no < b.train_no
)
SELECT train_a, train_b, count(*) AS n_days,
    CASE WHEN count(DISTINCT a.final_delay) > 1 AND count(DISTINCT b.final_delay) > 1
        THEN corr(a.final_delay, b.final_delay) END AS correlation
FROM pairs
JOIN final_delays a ON a.train_no = train_a
JOIN final_delays b ON b.train_no = train_b AND b.run_date = a.run_date
GROUP BY ALL
HAVING n_days >= 30
