SELECT to_date, count(record_id) AS n_records
FROM weeks LEFT JOIN published_rates USING (to_date) GROUP BY ALL
