SELECT ['both', 'type', 'country', 'all'][grouping(deal_type, account_country) + 1] AS level,
    deal_type, account_country, stage, count(converted_ts) / count(*) AS conversion_rate,
    count(converted_ts) AS numerator, count(*) AS denominator
FROM weekly_members JOIN opportunities USING (opportunity_id) JOIN owners USING (owner_id)
WHERE to_date = DATE '2016-09-01'
GROUP BY stage, CUBE (deal_type, account_country)
