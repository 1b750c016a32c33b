WITH edits AS (SELECT DISTINCT * FROM field_history)
SELECT *, CAST(0 AS BIGINT) AS n_archived FROM edits WHERE edit_ts >= '2013-10-01'
UNION ALL
SELECT *, count(*) OVER field FROM edits WHERE edit_ts < '2013-10-01'
WINDOW field AS (PARTITION BY opportunity_id, field_event)
QUALIFY row_number() OVER (field ORDER BY edit_ts DESC, event_seq DESC) = 1
