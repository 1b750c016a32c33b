SELECT opportunity_id,
    min(day) FILTER (ordinal = 1) AS qualified_date,
    min(day) FILTER (ordinal = 2) AS buying_process_date,
    min(day) FILTER (ordinal = 3) AS short_list_date,
    min(day) FILTER (ordinal = 4) AS chosen_vendor_date,
    min(day) FILTER (ordinal = 5) AS negotiation_date,
    min(day) FILTER (ordinal = 6) AS po_date,
    min(day) FILTER (ordinal = 7) AS won_date,
    min(day) FILTER (status = 'lost') AS lost_date,
    arg_max(stage, ordinal) FILTER (status <> 'lost') AS furthest_stage
FROM opportunities
LEFT JOIN (SELECT *, CAST(edit_ts AS DATE) AS day FROM arrivals) USING (opportunity_id)
GROUP BY ALL
