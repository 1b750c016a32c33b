WITH visits AS (
    SELECT DISTINCT opportunity_id, unnest([old_value, new_value]) AS stage, status AS ending
    FROM moves JOIN opportunities USING (opportunity_id) JOIN spellings ON spelling = current_stage
    WHERE status <> 'open'
)
SELECT stage, probability, count(opportunity_id) AS n_closed,
    count(*) FILTER (ending = 'won') AS n_won, n_won / greatest(n_closed, 1) AS win_rate,
    n_closed * probability / 100 AS expected_wins
FROM open_stages LEFT JOIN visits USING (stage)
GROUP BY stage, probability
