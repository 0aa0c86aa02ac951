-- uses: current_delays
WITH runs AS (
    SELECT train_no, run_date,
        first(station ORDER BY station_pos) AS origin, last(station ORDER BY station_pos) AS destination,
        first(delay_min ORDER BY station_pos) AS departure, last(delay_min ORDER BY station_pos) AS arrival
    FROM current_delays GROUP BY ALL HAVING origin <> destination
), pairs AS (
    SELECT o.train_no, i.train_no AS inbound_train_no, i.arrival, o.departure
    FROM runs o JOIN runs i ON i.origin = o.destination AND i.destination = o.origin
        AND i.train_no <> o.train_no AND o.run_date - i.run_date BETWEEN 1 AND 7
    QUALIFY row_number() OVER (PARTITION BY o.train_no, o.run_date ORDER BY i.run_date DESC, i.train_no) = 1
)
SELECT train_no, inbound_train_no, count(*) AS n_pairs,
    count(*) FILTER (arrival > 15) AS n_late_inbound,
    avg(departure) FILTER (arrival > 15) AS mean_after_late,
    avg(departure) FILTER (arrival <= 15) AS mean_after_on_time,
    CASE WHEN count(DISTINCT arrival) > 1 AND count(DISTINCT departure) > 1
        THEN corr(arrival, departure) END AS correlation
FROM pairs WHERE arrival IS NOT NULL AND departure IS NOT NULL
GROUP BY ALL
