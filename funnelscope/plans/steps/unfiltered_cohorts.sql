WITH early AS (
    SELECT * FROM clean_tracked
    WHERE CAST(edit_ts AS DATE) BETWEEN DATE '2015-09-01' AND DATE '2016-06-01'
)
SELECT stage, opportunity_id FROM early JOIN rated ON stage = old_value
UNION
SELECT stage, opportunity_id FROM early JOIN rated ON stage = new_value
