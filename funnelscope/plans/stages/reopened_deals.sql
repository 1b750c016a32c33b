WITH first_losses AS (
    SELECT * FROM arrivals WHERE status = 'lost'
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY opportunity_id)
),
fates AS (
    SELECT loss.opportunity_id, loss.stage, loss.edit_ts AS lost_ts,
        min(later.edit_ts) FILTER (later.status = 'open') AS reopened_ts,
        min(later.edit_ts) FILTER (later.status = 'won') AS won_ts
    FROM first_losses AS loss
    LEFT JOIN arrivals AS later
        ON later.opportunity_id = loss.opportunity_id AND later.arrival_no > loss.arrival_no
    GROUP BY ALL
)
SELECT CAST(year(lost_ts + INTERVAL 3 MONTH) AS INT) AS fiscal_year, stage AS lost_stage,
    count(*) AS n_deals, count(reopened_ts) AS n_reopened, count(won_ts) AS n_won,
    avg(date_diff('day', lost_ts, reopened_ts)) AS avg_days_to_reopen
FROM fates GROUP BY ALL
