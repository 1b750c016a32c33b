WITH lagged AS (
    SELECT *, CAST(converted_ts AS DATE) <= DATE '2016-06-01' + lag_days AS converted
    FROM (SELECT stage, CAST(unnest(range(0, 92, 7)) AS INT) AS lag_days FROM rated)
    LEFT JOIN members USING (stage)
)
SELECT stage, lag_days,
    count(*) FILTER (converted) / greatest(count(opportunity_id), 1) AS conversion_rate,
    count(*) FILTER (converted) AS numerator, count(opportunity_id) AS denominator
FROM lagged GROUP BY ALL
