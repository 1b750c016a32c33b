SELECT CAST(to_date - INTERVAL 12 MONTH AS DATE) AS from_date, to_date,
    DATE '2016-09-01' AS report_date, stage AS from_stage, to_stage,
    conversion_rate, numerator, denominator,
    CAST(row_number() OVER (ORDER BY to_date DESC, ordinal) AS INT) AS position
FROM weekly_rates
