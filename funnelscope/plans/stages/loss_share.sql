SELECT *,
    100 * n_events / sum(n_events) OVER () AS pct_events,
    100 * total_days / nullif(sum(total_days) OVER (), 0) AS pct_days,
    100 * n_events / sum(n_events) OVER (PARTITION BY fiscal_period) AS pct_period_events
FROM (
    SELECT fiscal_period, old_value, new_value, count(*) AS n_events,
        CAST(sum(days_in_stage) AS BIGINT) AS total_days
    FROM losses WHERE fiscal_year BETWEEN 2014 AND 2016 GROUP BY ALL
)
