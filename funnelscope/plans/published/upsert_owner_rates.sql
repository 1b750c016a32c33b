WITH fresh AS (SELECT *, stage AS from_stage, DATE '2016-09-01' AS to_date FROM owner_rates)
SELECT record_id, owner_id, to_date, from_stage, report_date,
    conversion_rate, numerator, denominator, 'kept' AS action
FROM published_rates ANTI JOIN fresh USING (owner_id, to_date, from_stage)
UNION ALL
SELECT record_id, owner_id, to_date, from_stage, to_date,
    fresh.conversion_rate, fresh.numerator, fresh.denominator,
    if(record_id IS NULL, 'inserted', 'updated')
FROM fresh LEFT JOIN published_rates USING (owner_id, to_date, from_stage)
