WITH cycles AS (
    SELECT CAST(year(min(edit_ts) + INTERVAL 3 MONTH) AS INT) AS fiscal_year, deal_type,
        CAST(date_diff('day', created_ts, min(edit_ts)) AS INT) AS days
    FROM arrivals JOIN opportunities USING (opportunity_id)
    WHERE status = 'won'
    GROUP BY opportunity_id, deal_type, created_ts HAVING days >= 0
)
SELECT fiscal_year, deal_type, count(*) AS n_deals, avg(days) AS avg_days,
    min(days) FILTER (share >= 0.5) AS median_days, min(days) FILTER (share >= 0.9) AS p90_days
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY fiscal_year, deal_type ORDER BY days) AS share
    FROM cycles
)
GROUP BY ALL
