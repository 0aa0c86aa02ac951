-- uses: page_requests
WITH first_success AS (
    FROM page_responses WHERE http_status BETWEEN 200 AND 299
    QUALIFY row_number() OVER (PARTITION BY train_no ORDER BY fetched_at, response_id) = 1
), last_answer AS (
    FROM page_responses
    QUALIFY row_number() OVER (PARTITION BY train_no ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT r.train_no, r.file_name,
    CASE WHEN NOT pending THEN 'skipped'
        WHEN s.response_id IS NOT NULL THEN 'fetched'
        WHEN l.response_id IS NULL THEN 'pending'
        WHEN l.http_status BETWEEN 300 AND 399 THEN 'redirect'
        ELSE 'failed' END AS status,
    CASE WHEN pending THEN coalesce(s.response_id, l.response_id) END AS response_id,
    CASE WHEN status = 'fetched' THEN length(coalesce(s.body, '')) END AS n_chars
FROM page_requests r
LEFT JOIN first_success s USING (train_no)
LEFT JOIN last_answer l USING (train_no)
