WITH days AS (
    SELECT CAST(day AS DATE) AS to_date
    FROM generate_series(DATE '2012-01-01', DATE '2016-09-30', INTERVAL 1 DAY) AS every(day)
),
daily_members AS (
    SELECT to_date, stage, opportunity_id, bool_or(advances) AS converted
    FROM (FROM touches SEMI JOIN reported_deals USING (opportunity_id))
    JOIN days ON edit_ts BETWEEN to_date - INTERVAL 12 MONTH AND to_date
    GROUP BY ALL
    HAVING CAST(min(edit_ts) AS DATE) <= to_date - INTERVAL 3 MONTH
)
SELECT to_date, stage,
    count(*) FILTER (converted) / greatest(count(opportunity_id), 1) AS conversion_rate,
    count(*) FILTER (converted) AS numerator, count(opportunity_id) AS denominator
FROM (FROM days, rated) LEFT JOIN daily_members USING (to_date, stage)
GROUP BY ALL
