SELECT record_id, conversion_rate FROM published_rates
