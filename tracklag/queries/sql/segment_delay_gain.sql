-- uses: movements
SELECT from_station, to_station, count(*) AS n_passages, count(DISTINCT train_no) AS n_trains,
    avg(gain) AS mean_gain, max(gain) AS max_gain, avg((gain < 0)::INT) AS recovery_share
FROM movements WHERE gain IS NOT NULL GROUP BY ALL
