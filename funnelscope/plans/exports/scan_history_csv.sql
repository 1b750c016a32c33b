SELECT file_name, line_no, opportunity_id, field_event, old_value, new_value, edit_ts,
    texts[list_position(names, 'StageName')] AS current_stage,
    CAST(times[list_position(names, 'CreatedDate')] AS DATE) AS created_date,
    texts[list_position(names, 'Name')] AS owner_name,
    TRY_CAST(regexp_extract(
        texts[list_position(names, 'Probability(%)')], '^0*(100|\d\d?)(\.0+)?$', 1) AS INT)
        AS probability,
    texts[list_position(names, 'AccountCountry')] AS account_country,
    CAST(times[list_position(names, 'StageChangeDate')] AS DATE) AS stage_change_date
FROM export_records
