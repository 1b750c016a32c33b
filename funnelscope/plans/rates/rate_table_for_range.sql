WITH cohort AS (
    SELECT stage, opportunity_id, bool_or(advances) AS converted FROM touches
    WHERE CAST(edit_ts AS DATE) BETWEEN DATE '2015-10-17' AND DATE '2016-06-13'
    GROUP BY ALL
)
SELECT stage, count(*) FILTER (converted) / greatest(count(opportunity_id), 1) AS conversion_rate,
    count(*) FILTER (converted) AS numerator, count(opportunity_id) AS denominator,
    DATE '2015-10-17' AS from_date, DATE '2016-06-13' AS to_date
FROM rated LEFT JOIN cohort USING (stage)
GROUP BY ALL
