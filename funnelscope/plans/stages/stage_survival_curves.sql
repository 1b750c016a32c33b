WITH lengths AS (
    SELECT stage, valid_to IS NOT NULL AS ended,
        coalesce(days, greatest(date_diff('day', valid_from, DATE '2016-10-01'), 0)) AS length
    FROM stays SEMI JOIN open_stages USING (stage)
),
exits AS (
    SELECT stage, CAST(length AS INT) AS days,
        (SELECT count(*) FROM lengths WHERE stage = own.stage AND length >= own.length)
            AS n_at_risk,
        count(*) AS n_exits
    FROM lengths AS own WHERE ended GROUP BY stage, length
)
SELECT *, product(1 - n_exits / n_at_risk) OVER (PARTITION BY stage ORDER BY days) AS survival
FROM exits
