-- uses: current_delays
WITH reports AS (FROM current_delays WHERE delay_min IS NOT NULL)
SELECT m.train_no, m.run_date, m.station_pos, m.station,
    b.station_pos AS before_pos, a.station_pos AS after_pos,
    b.delay_min + (a.delay_min - b.delay_min) * (m.station_pos - b.station_pos)
        / (a.station_pos - b.station_pos) AS estimated_delay
FROM current_delays m
ASOF LEFT JOIN reports b
    ON b.train_no = m.train_no AND b.run_date = m.run_date AND m.station_pos > b.station_pos
ASOF LEFT JOIN reports a
    ON a.train_no = m.train_no AND a.run_date = m.run_date AND m.station_pos < a.station_pos
WHERE m.delay_min IS NULL
