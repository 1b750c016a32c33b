WITH placed AS (
    SELECT *, cume_dist() OVER (PARTITION BY fiscal_year, stage ORDER BY days_in_stage) AS share
    FROM timed JOIN open_stages ON stage = old_value
)
SELECT fiscal_year, stage, count(*) AS n_events,
    min(days_in_stage) FILTER (share >= 0.5) AS p50_days,
    min(days_in_stage) FILTER (share >= 0.9) AS p90_days,
    min(days_in_stage) FILTER (share >= 0.99) AS p99_days
FROM placed GROUP BY ALL
