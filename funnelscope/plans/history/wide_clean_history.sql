SELECT event_seq, opportunity_id, edit_ts, old_value, new_value, days_in_stage, probability,
    fiscal_year, fiscal_quarter, fiscal_period, account_country,
    CAST(date_diff('day', created_ts, edit_ts) AS INT) AS age_days
FROM timed
LEFT JOIN opportunities USING (opportunity_id)
LEFT JOIN funnel_stages ON stage = new_value
