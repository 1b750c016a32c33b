SELECT opportunity_id, stay_no, stage, valid_from, valid_to, next_stage, days FROM stays
