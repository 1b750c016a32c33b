WITH followed AS (
    SELECT CAST(date_trunc('month', created_ts) AS DATE) AS created_month,
        CAST(n AS INT) AS months_after,
        created_month + to_months(months_after + 1) AS until,
        EXISTS (
            FROM arrivals
            WHERE opportunity_id = deal.opportunity_id AND status = 'won' AND edit_ts < until
        ) AS won
    FROM opportunities AS deal, range(13) AS later(n)
    WHERE deal_type = 'New Business'
)
SELECT created_month, months_after, count(*) AS n_deals, count(*) FILTER (won) AS n_won,
    n_won / n_deals AS win_rate
FROM followed WHERE until <= DATE '2016-10-01' GROUP BY created_month, months_after
