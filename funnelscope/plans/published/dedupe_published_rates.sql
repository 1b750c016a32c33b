SELECT record_id, owner_id, to_date, from_stage, report_date,
    conversion_rate, numerator, denominator, n_versions
FROM current_records
