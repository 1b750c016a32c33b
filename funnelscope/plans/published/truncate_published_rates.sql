SELECT record_id, conversion_rate AS old_rate, cut_rate AS conversion_rate,
    cut_rate IS DISTINCT FROM old_rate AS changed
FROM figures
