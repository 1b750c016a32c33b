SELECT *, n_deals / sum(n_deals) OVER (PARTITION BY fiscal_year, old_stage) AS share
FROM (
    SELECT CAST(year(edit_ts + INTERVAL 3 MONTH) AS INT) AS fiscal_year,
        was.stage AS old_stage, now.stage AS new_stage,
        CASE
            WHEN was.stage = now.stage THEN 'same'
            WHEN now.status = 'lost' THEN 'lost'
            WHEN was.status <> 'open' THEN 'reopened'
            WHEN now.ordinal < was.ordinal THEN 'back'
            WHEN now.ordinal = was.ordinal + 1 THEN 'next'
            ELSE 'skip'
        END AS kind,
        count(*) AS n_moves, count(DISTINCT opportunity_id) AS n_deals
    FROM moves
    JOIN funnel_stages AS was ON was.stage = old_value
    JOIN funnel_stages AS now ON now.stage = new_value
    GROUP BY ALL
)
