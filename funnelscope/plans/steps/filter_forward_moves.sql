SELECT event_seq, opportunity_id, edit_ts, old_value AS old_stage, new_value AS new_stage,
    new_ordinal - old_ordinal - 1 AS stages_skipped
FROM clean_tracked WHERE old_ordinal >= 1 AND new_ordinal > old_ordinal
