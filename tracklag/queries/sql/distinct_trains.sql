-- uses: flatten_catalog
SELECT train_no, replace(name, ' ', '_') AS name, category,
    count(*) OVER (PARTITION BY train_no) AS n_entries
FROM flatten_catalog
WHERE train_no IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY train_no ORDER BY catalog_id DESC, entry_pos DESC) = 1
