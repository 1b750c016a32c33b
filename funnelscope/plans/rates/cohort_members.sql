SELECT stage, opportunity_id, owner_id, first_touch_ts, converted_ts IS NOT NULL AS converted,
    converted_ts
FROM members
