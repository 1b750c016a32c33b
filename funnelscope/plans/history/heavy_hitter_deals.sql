SELECT CAST(date_trunc('month', edit_ts) AS DATE) AS edit_month, opportunity_id,
    count(*) AS approx_rows,
    CAST(sum(count(*)) OVER (PARTITION BY edit_month) AS BIGINT) AS month_rows
FROM field_history
GROUP BY edit_month, opportunity_id
QUALIFY approx_rows * 100 >= month_rows
