SELECT opportunity_id, * EXCLUDE (opportunity_id)
FROM field_history JOIN opportunities USING (opportunity_id)
