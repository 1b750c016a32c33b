SELECT this.event_seq, this.opportunity_id, this.edit_ts, earlier.event_seq AS previous_seq,
    earlier.new_value AS expected_value, this.old_value AS found_value
FROM numbered_moves AS this
JOIN numbered_moves AS earlier
    ON earlier.opportunity_id = this.opportunity_id AND earlier.move_no = this.move_no - 1
WHERE this.old_value IS DISTINCT FROM earlier.new_value
