SELECT DATE '2015-09-01' AS from_date, to_date, to_date AS report_date, stage AS from_stage,
    to_stage, conversion_rate, numerator, denominator
FROM latest_rates
