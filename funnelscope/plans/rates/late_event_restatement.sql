WITH known_members AS (
    SELECT to_date, stage, opportunity_id, bool_or(advances) AS converted
    FROM weekly_touches SEMI JOIN reported_deals USING (opportunity_id)
    WHERE loaded_ts <= to_date
    GROUP BY ALL HAVING bool_or(admitted)
)
SELECT to_date, stage, count(*) FILTER (converted) AS known_numerator,
    count(opportunity_id) AS known_denominator, numerator, denominator,
    known_numerator <> numerator OR known_denominator <> denominator AS restated
FROM weekly_rates LEFT JOIN known_members USING (to_date, stage)
GROUP BY to_date, stage, numerator, denominator
