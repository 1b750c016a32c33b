SELECT record_id, CAST(to_date - INTERVAL 12 MONTH AS DATE) AS from_date,
    CAST(to_date - INTERVAL 3 MONTH AS DATE) AS cohort_end, to_date
FROM published_rates
