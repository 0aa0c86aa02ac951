-- uses: weather_answers
SELECT response_id, train_no, reason,
    train_no IN (SELECT train_no FROM weather_answers WHERE reason IS NULL) AS train_covered
FROM weather_answers
WHERE reason IS NOT NULL
