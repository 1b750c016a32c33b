SELECT to_date, stage, conversion_rate, numerator, denominator
FROM weekly_rates WHERE to_date >= DATE '2016-09-01' - 7 * 12
