-- uses: distinct_trains
WITH named AS (
    SELECT train_no,
        'https://rail.example/train/' || name || '-' || train_no || '/history?d=1y' AS url,
        regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') || '_' || train_no || '.html'
            AS file_name
    FROM distinct_trains
)
SELECT *, file_name NOT IN (SELECT file_name FROM history_pages) AS pending FROM named
