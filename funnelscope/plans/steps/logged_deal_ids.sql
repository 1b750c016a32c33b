SELECT DISTINCT opportunity_id FROM field_history
