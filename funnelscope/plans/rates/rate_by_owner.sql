SELECT owner_id, owner_name, stage, conversion_rate, numerator, denominator FROM owner_rates
