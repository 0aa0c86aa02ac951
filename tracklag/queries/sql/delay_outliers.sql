-- uses: current_delays
WITH centred AS (
    SELECT *, median(delay_min) OVER (PARTITION BY station) AS median_delay FROM current_delays
), spread AS (
    SELECT *, median(abs(delay_min - median_delay)) OVER (PARTITION BY station) AS mad FROM centred
)
SELECT *, (delay_min - median_delay) / greatest(mad, 1) AS score FROM spread WHERE abs(score) > 10
