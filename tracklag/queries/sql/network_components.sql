-- uses: current_delays, movements
WITH RECURSIVE links(here, there) AS (
    SELECT from_station, to_station FROM movements
    UNION
    SELECT to_station, from_station FROM movements
), reached(station, other) AS (
    SELECT DISTINCT station, station FROM current_delays
    UNION
    SELECT station, there FROM reached JOIN links ON here = other
)
SELECT station, min(other) AS network, count(*) AS n_stations FROM reached GROUP BY station
