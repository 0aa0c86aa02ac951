-- uses: flatten_catalog
WITH documents AS (
    SELECT catalog_id, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM catalog_files
), entries AS (
    SELECT catalog_id, train_no IS NULL OR name IS NULL AS incomplete,
        name IS NOT NULL AND EXISTS (
            FROM flatten_catalog later
            WHERE later.train_no = e.train_no AND later.name IS NOT NULL
                AND (later.catalog_id, later.entry_pos) > (e.catalog_id, e.entry_pos)
        ) AS overridden
    FROM flatten_catalog e
)
SELECT catalog_id, coalesce(json_type(document) = 'OBJECT', false) AS readable,
    try_cast(document ->> 'total_trains' AS BIGINT) AS declared_total,
    count(incomplete) AS n_entries,
    count(*) FILTER (incomplete) AS n_incomplete,
    count(*) FILTER (overridden) AS n_overridden,
    declared_total = n_entries AS total_matches
FROM documents LEFT JOIN entries USING (catalog_id)
GROUP BY catalog_id, document
