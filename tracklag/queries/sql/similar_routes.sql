WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY train_no) AS n_stations
    FROM (SELECT DISTINCT train_no, station FROM delay_history)
)
SELECT a.train_no AS train_a, b.train_no AS train_b, count(*) AS n_shared,
    n_shared / (a.n_stations + b.n_stations - n_shared) AS similarity
FROM served a JOIN served b ON a.station = b.station AND a.train_no < b.train_no
GROUP BY a.train_no, b.train_no, a.n_stations, b.n_stations
HAVING similarity >= 0.7
