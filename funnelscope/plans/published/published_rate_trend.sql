WITH points AS (SELECT * FROM current_records WHERE conversion_rate BETWEEN 0 AND 1)
SELECT this.owner_id, this.from_stage, this.to_date, this.conversion_rate,
    this.conversion_rate - max(past.conversion_rate) FILTER (past.to_date = this.to_date - 7)
        AS weekly_change,
    avg(past.conversion_rate) AS avg_4_weeks, CAST(count(*) AS INT) AS n_points
FROM points AS this
JOIN points AS past ON past.owner_id IS NOT DISTINCT FROM this.owner_id
    AND past.from_stage = this.from_stage
    AND past.to_date BETWEEN this.to_date - 27 AND this.to_date
GROUP BY this.owner_id, this.from_stage, this.to_date, this.conversion_rate
