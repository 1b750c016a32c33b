SELECT CAST((date_diff('day', edit_ts, DATE '2016-07-13') + 29) // 30 AS INT) AS months_ago,
    count(DISTINCT event_seq) AS n_events, count(DISTINCT opportunity_id) AS n_deals,
    DATE '2016-07-13' - 30 * months_ago AS from_date
FROM tracked WHERE edit_ts < DATE '2016-07-13' GROUP BY months_ago
