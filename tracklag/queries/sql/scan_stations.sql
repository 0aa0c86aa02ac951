WITH documents AS (
    SELECT file_id,
        CASE WHEN json_valid(body) THEN json_extract(body, '$.features[*]') END AS features
    FROM station_files
), features AS (
    SELECT file_id, generate_subscripts(features, 1) - 1 AS feature_pos,
        unnest(features) -> 'properties' AS p
    FROM documents
)
SELECT file_id, feature_pos::INT AS feature_pos, p ->> 'code' AS code, p ->> 'name' AS name,
    p ->> 'state' AS state, p ->> 'zone' AS zone,
    (p ->> 'lat')::DOUBLE AS lat, (p ->> 'long')::DOUBLE AS lon
FROM features
