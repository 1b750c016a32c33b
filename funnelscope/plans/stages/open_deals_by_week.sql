SELECT to_date AS as_of, cell.stage, count(opportunity_id) AS n_deals,
    avg(date_diff('day', valid_from, to_date)) AS avg_days,
    count(opportunity_id) * probability / 100 AS expected_wins
FROM (FROM weeks, open_stages) AS cell
LEFT JOIN stays ON stays.stage = cell.stage
    AND valid_from <= to_date AND (valid_to IS NULL OR valid_to > to_date)
GROUP BY to_date, cell.stage, probability
