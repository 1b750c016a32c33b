SELECT opportunity_id, created_date, try_strptime(created_date, '%m/%d/%Y') AS created_ts
FROM partner_report
