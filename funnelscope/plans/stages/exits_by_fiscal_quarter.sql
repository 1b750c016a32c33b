SELECT fiscal_period, old_value, count(*) AS n_events,
    CAST(sum(days_in_stage) AS BIGINT) AS total_days
FROM timed WHERE fiscal_year BETWEEN 2014 AND 2016 GROUP BY ALL
