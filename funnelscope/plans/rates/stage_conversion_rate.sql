WITH cohort AS (
    SELECT stage, opportunity_id,
        bool_or(edit_ts < DATE '2015-10-01' AND new_value = stage) AS came,
        bool_or(edit_ts < DATE '2015-10-01' AND old_value = stage) AS went,
        bool_or(advances) AS converted
    FROM touches
    WHERE CAST(edit_ts AS DATE) BETWEEN DATE '2014-10-01' AND DATE '2016-03-31'
    GROUP BY ALL HAVING came OR went
)
SELECT stage, count(*) FILTER (came) AS n_entered, count(*) FILTER (went) AS n_left,
    count(*) FILTER (converted) / greatest(count(opportunity_id), 1) AS conversion_rate,
    count(*) FILTER (converted) AS numerator, count(opportunity_id) AS denominator
FROM rated LEFT JOIN cohort USING (stage)
GROUP BY ALL
