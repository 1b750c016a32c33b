SELECT stage, denominator FROM latest_rates
