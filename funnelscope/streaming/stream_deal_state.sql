SELECT opportunity_id, arg_max(stage, arrival_no) AS stage, arg_max(status, arrival_no) AS status,
    max(edit_ts) AS since_ts, arg_max(stage, ordinal) FILTER (status <> 'lost') AS furthest_stage,
    count(*) AS n_arrivals
FROM arrivals GROUP BY opportunity_id
