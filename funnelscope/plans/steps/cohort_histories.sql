SELECT opportunity_id, * EXCLUDE (opportunity_id)
FROM tracked SEMI JOIN members USING (opportunity_id)
