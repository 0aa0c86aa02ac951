-- uses: scan_stations
SELECT * FROM scan_stations
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY file_id, feature_pos) = 1
