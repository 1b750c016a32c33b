SELECT stage, count(event_seq) AS n_events,
    CAST(coalesce(floor(avg(days_in_stage)), 0) AS BIGINT) AS avg_days,
    CAST(coalesce(floor(round(stddev_samp(days_in_stage), 9)), 0) AS BIGINT) AS stdev_days,
    CAST(coalesce(max(days_in_stage), 0) AS BIGINT) AS max_days
FROM funnel_stages LEFT JOIN timed ON old_value = stage
GROUP BY ALL
