SELECT fiscal_period, old_value, count(COLUMNS(* EXCLUDE (fiscal_period, old_value))) AS "n_\0"
FROM (
    SELECT event_seq, opportunity_id, edit_ts, old_value, new_value, days_in_stage, probability,
        fiscal_year, fiscal_quarter, fiscal_period, account_country,
        date_diff('day', created_ts, edit_ts) AS age_days
    FROM timed
    LEFT JOIN opportunities USING (opportunity_id)
    LEFT JOIN funnel_stages ON stage = new_value
)
WHERE fiscal_year BETWEEN 2014 AND 2016
GROUP BY fiscal_period, old_value
