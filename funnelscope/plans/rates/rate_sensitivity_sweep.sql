WITH dwell AS (
    SELECT stage, CAST(coalesce(floor(avg(days_in_stage)), 0) AS BIGINT) AS avg_days,
        CAST(coalesce(floor(round(stddev_samp(days_in_stage), 9)), 0) AS BIGINT) AS stdev_days
    FROM rated LEFT JOIN timed ON old_value = stage GROUP BY ALL
),
settings AS (
    SELECT *, DATE '2016-06-30' - CAST(avg_days + k * stdev_days AS INT) AS cohort_end,
        cohort_end - window_days AS from_date
    FROM dwell, unnest([90, 180, 360, 720]) AS lengths(window_days), unnest([1, 2]) AS lags(k)
),
cohorts AS (
    SELECT stage, window_days, k, opportunity_id, bool_or(advances) AS converted
    FROM settings JOIN touches USING (stage)
    WHERE CAST(edit_ts AS DATE) BETWEEN from_date AND DATE '2016-06-30'
    GROUP BY ALL HAVING bool_or(CAST(edit_ts AS DATE) <= cohort_end)
)
SELECT stage, window_days, k, avg_days, stdev_days, from_date, cohort_end,
    count(*) FILTER (converted) / greatest(count(opportunity_id), 1) AS conversion_rate,
    count(*) FILTER (converted) AS numerator, count(opportunity_id) AS denominator
FROM settings LEFT JOIN cohorts USING (stage, window_days, k)
GROUP BY ALL
