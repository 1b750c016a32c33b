SELECT record_id, conversion_rate, cut_rate AS truncated_rate FROM figures
