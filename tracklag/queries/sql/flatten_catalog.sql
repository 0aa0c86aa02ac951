WITH documents AS (
    SELECT catalog_id, CASE WHEN json_valid(body) THEN body::JSON -> 'categories' END AS categories
    FROM catalog_files
), categories AS (
    SELECT catalog_id, unnest(json_keys(categories)) AS category,
        unnest(json_extract(categories, '$.*')) AS items,
        generate_subscripts(json_keys(categories), 1) AS category_pos
    FROM documents
), entries AS (
    SELECT catalog_id, category, category_pos, unnest(json_extract(items, '$[*]')) AS entry,
        generate_subscripts(json_extract(items, '$[*]'), 1) AS item_pos
    FROM categories
)
SELECT catalog_id,
    (row_number() OVER (PARTITION BY catalog_id ORDER BY category_pos, item_pos) - 1)::INT
        AS entry_pos,
    category, entry ->> 'train_no' AS train_no, entry ->> 'name' AS name, entry ->> 'type' AS type,
    entry ->> 'route' AS route, entry ->> 'distance_km' AS distance_km,
    entry ->> 'frequency' AS frequency, entry ->> 'direction' AS direction
FROM entries
