WITH judged AS (
    SELECT stage, opportunity_id, edit_ts,
        CASE
            WHEN old_value <> stage THEN 5
            WHEN new_ordinal = 7 THEN 1
            WHEN advances THEN 2
            WHEN new_ordinal < 0 OR (old_ordinal = 2 AND new_ordinal = 1) THEN 3
            ELSE 4
        END AS kind
    FROM touches WHERE CAST(edit_ts AS DATE) BETWEEN DATE '2014-10-01' AND DATE '2016-03-31'
)
SELECT stage, opportunity_id, ['won', 'advanced', 'lost', 'other', 'waiting'][min(kind)] AS outcome,
    first(edit_ts ORDER BY kind, edit_ts) FILTER (kind < 5) AS outcome_ts
FROM judged GROUP BY stage, opportunity_id HAVING min(edit_ts) < DATE '2015-10-01'
