SELECT operation, outcome,
    if(outcome = 'failed', json_extract_string(reply, '$.errors[0].statusCode'), NULL)
        AS status_code,
    count(*) AS n_attempts, count(DISTINCT record_id) AS n_records, max(attempt_ts) AS last_ts
FROM attempts GROUP BY ALL
