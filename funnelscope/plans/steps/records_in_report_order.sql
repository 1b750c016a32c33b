SELECT record_id, owner_id, to_date, from_stage, CAST(row_number() OVER report AS INT) AS position
FROM current_records LEFT JOIN spellings ON spelling = from_stage
WINDOW report AS (PARTITION BY owner_id ORDER BY to_date DESC, ordinal NULLS LAST, from_stage)
