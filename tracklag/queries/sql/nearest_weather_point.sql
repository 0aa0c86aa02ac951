-- uses: first_station_per_code
SELECT s.code, p.point_lat, p.point_lon, p.distance_km
FROM first_station_per_code s
LEFT JOIN LATERAL (
    SELECT a.lat AS point_lat, a.lon AS point_lon,
        2 * 6371 * asin(sqrt(least(1, sin(radians(a.lat - s.lat) / 2) ^ 2
            + cos(radians(s.lat)) * cos(radians(a.lat)) * sin(radians(a.lon - s.lon) / 2) ^ 2)))
            AS distance_km
    FROM (SELECT DISTINCT lat, lon FROM weather_archive) a
    WHERE distance_km <= 50
    ORDER BY distance_km, point_lat, point_lon
    LIMIT 1
) p ON true
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
