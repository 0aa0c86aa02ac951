-- uses: fetch_stage
SELECT status, count(train_no) AS n_trains
FROM (VALUES ('fetched'), ('skipped'), ('redirect'), ('failed'), ('pending')) statuses(status)
LEFT JOIN fetch_stage USING (status)
GROUP BY status
