WITH channelled AS (
    SELECT *, if(opportunity_id IN (SELECT opportunity_id FROM partner_rows), 'partner', 'direct')
        AS channel
    FROM members
)
SELECT channel, stage, count(converted_ts) / greatest(count(opportunity_id), 1) AS conversion_rate,
    count(converted_ts) AS numerator, count(opportunity_id) AS denominator
FROM (SELECT stage, unnest(['partner', 'direct']) AS channel FROM rated)
LEFT JOIN channelled USING (channel, stage)
GROUP BY ALL
