SELECT fiscal_period, old_value AS stage, count(*) AS n_exits,
    count(*) FILTER (new_value = 'Closed Deferred') AS n_deferred,
    count(*) FILTER (new_value = 'Closed Lost') AS n_lost,
    CAST(sum(if(new_ordinal < 0, days_in_stage, 0)) AS BIGINT) AS loss_days,
    (n_deferred + n_lost) / n_exits AS loss_rate
FROM timed WHERE old_ordinal >= 0 GROUP BY fiscal_period, old_value
