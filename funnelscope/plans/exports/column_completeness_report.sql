SELECT fiscal_period, old_value, count(*) AS n_events, count(field_event) AS n_field_event,
    count(texts[list_position(names, 'StageName')]) AS n_stage_name,
    count(texts[list_position(names, 'CreatedDate')]) AS n_created_date,
    count(texts[list_position(names, 'Name')]) AS n_owner_name,
    count(texts[list_position(names, 'Probability(%)')]) AS n_probability,
    count(texts[list_position(names, 'AccountCountry')]) AS n_account_country,
    count(texts[list_position(names, 'StageChangeDate')]) AS n_stage_change_date,
    count(texts[list_position(names, 'StageDuration')]) AS n_stage_duration,
    count(texts[list_position(names, 'Age')]) AS n_age,
    row_number() OVER (ORDER BY fiscal_period, old_value) AS position
FROM clean_export_records
WHERE fiscal_year BETWEEN 2014 AND 2016
GROUP BY fiscal_period, old_value
