WITH responses AS (
    SELECT 'page' AS service, response_id, train_no, fetched_at, http_status, redirect_to
    FROM page_responses
    UNION
    SELECT 'weather', response_id, train_no, fetched_at, http_status, NULL FROM weather_responses
)
SELECT service, response_id, train_no, http_status,
    CASE http_status // 100 WHEN 2 THEN 'ok' WHEN 3 THEN 'redirect' ELSE 'failed' END AS outcome,
    CASE WHEN outcome = 'redirect' THEN redirect_to END AS redirect_to,
    row_number() OVER (PARTITION BY service, train_no ORDER BY fetched_at, response_id)::INT
        AS attempt
FROM responses
