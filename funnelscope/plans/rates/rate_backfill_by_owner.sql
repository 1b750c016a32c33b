SELECT to_date, owner_id, stage, count(converted_ts) / count(*) AS conversion_rate,
    count(converted_ts) AS numerator, count(*) AS denominator
FROM weekly_members JOIN reported_deals USING (opportunity_id)
GROUP BY ALL
