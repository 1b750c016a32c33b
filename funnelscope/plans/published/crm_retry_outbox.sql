SELECT record_id, cut_rate AS conversion_rate,
    last(outcome ORDER BY attempt_ts, attempt_id) AS outcome, count(*) AS n_attempts
FROM attempts JOIN figures USING (record_id)
WHERE operation = 'update'
GROUP BY ALL HAVING last(outcome ORDER BY attempt_ts, attempt_id) <> 'success'
