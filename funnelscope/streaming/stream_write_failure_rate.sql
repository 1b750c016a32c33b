SELECT time_bucket(INTERVAL 6 HOUR, attempt_ts) - to_hours(back) AS window_start, operation,
    count(*) AS n_attempts, count(*) FILTER (outcome <> 'success') AS n_bad,
    n_bad / n_attempts AS failure_rate, n_attempts >= 5 AND 2 * n_bad >= n_attempts AS alert
FROM attempts, unnest([0, 6, 12, 18]) AS starts(back)
GROUP BY window_start, operation
