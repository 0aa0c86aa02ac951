-- uses: current_delays
WITH stops AS (
    SELECT DISTINCT train_no, station_pos, station FROM current_delays
), runs AS (
    SELECT DISTINCT train_no, run_date FROM current_delays
), records AS (
    SELECT train_no, 0 AS line_no,
        ['Train', 'Date'] || list(station ORDER BY station_pos, station) AS cells
    FROM stops GROUP BY train_no
    UNION ALL
    SELECT train_no, row_number() OVER (PARTITION BY train_no ORDER BY run_date),
        [train_no, run_date::VARCHAR]
            || list(coalesce(round(delay_min)::BIGINT::VARCHAR, '') ORDER BY station_pos, station)
    FROM runs JOIN stops USING (train_no)
    LEFT JOIN current_delays USING (train_no, run_date, station_pos, station)
    GROUP BY train_no, run_date
)
SELECT train_no, line_no::INT AS line_no,
    array_to_string([
        CASE WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE c END
        FOR c IN cells], ',') AS line
FROM records
