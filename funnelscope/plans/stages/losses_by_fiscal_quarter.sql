SELECT fiscal_period, old_value, new_value, count(*) AS n_events,
    CAST(sum(days_in_stage) AS BIGINT) AS total_days
FROM losses WHERE fiscal_year BETWEEN 2014 AND 2016 GROUP BY ALL
