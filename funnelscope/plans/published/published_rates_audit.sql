SELECT record_id, 'missing_figure' AS fault FROM published_rates
WHERE conversion_rate IS NULL OR numerator IS NULL OR denominator IS NULL
UNION ALL
SELECT record_id, 'bad_rate' FROM published_rates
WHERE isnan(conversion_rate) OR conversion_rate < 0 OR conversion_rate > 1
UNION ALL
SELECT record_id, 'bad_counts' FROM published_rates
WHERE denominator IS NOT NULL AND (numerator < 0 OR numerator > denominator)
UNION ALL
SELECT record_id, 'rate_mismatch' FROM published_rates
WHERE conversion_rate BETWEEN 0 AND 1 AND numerator IS NOT NULL
    AND abs(conversion_rate - if(denominator = 0, 0, numerator / denominator)) > 0.00011
UNION ALL
SELECT record_id, 'bad_window' FROM published_rates
WHERE from_date IS DISTINCT FROM to_date - INTERVAL 12 MONTH
UNION ALL
SELECT record_id, 'bad_label' FROM published_rates AS p
ANTI JOIN rated ON rated.stage = p.from_stage AND rated.to_stage = p.to_stage
