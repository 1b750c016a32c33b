WITH routes AS (
    SELECT opportunity_id, string_agg(stage, ' > ' ORDER BY first_no) AS path,
        arg_max(status, last_no) AS outcome
    FROM (
        SELECT opportunity_id, stage, status, min(arrival_no) AS first_no,
            max(arrival_no) AS last_no
        FROM arrivals GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT outcome,
    CAST(row_number() OVER (PARTITION BY outcome ORDER BY count(*) DESC, path) AS INT) AS position,
    path, count(*) AS n_deals, count(*) / sum(count(*)) OVER (PARTITION BY outcome) AS share
FROM routes
GROUP BY outcome, path
QUALIFY position <= 20
