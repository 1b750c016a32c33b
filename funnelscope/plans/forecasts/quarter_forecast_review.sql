WITH days AS (
    SELECT CAST(DATE '2013-10-01' + 3 * n * INTERVAL 1 MONTH AS DATE) AS as_of
    FROM range(13) AS q(n)
),
field_values AS (
    SELECT as_of, opportunity_id, field_event, if(min(edit_ts) <= as_of,
        last(new_value ORDER BY edit_ts, event_seq) FILTER (edit_ts <= as_of),
        first(old_value ORDER BY edit_ts, event_seq)) AS value
    FROM field_history, days
    WHERE field_event IN ('StageName', 'Owner', 'Amount', 'CloseDate')
    GROUP BY as_of, opportunity_id, field_event
),
texts AS (
    SELECT as_of, opportunity_id,
        if(bool_or(field_event = 'StageName'),
            max(value) FILTER (field_event = 'StageName'), current_stage) AS spelling,
        if(bool_or(field_event = 'Owner'),
            max(value) FILTER (field_event = 'Owner'), owner_id) AS rep,
        max(value) FILTER (field_event = 'Amount') AS amount,
        max(value) FILTER (field_event = 'CloseDate') AS close_date
    FROM opportunities
    JOIN days ON created_ts <= as_of
    LEFT JOIN field_values USING (as_of, opportunity_id)
    GROUP BY as_of, opportunity_id, current_stage, owner_id
),
states AS (
    SELECT as_of, opportunity_id, rep, spellings.status, probability,
        if(amount SIMILAR TO '[0-9]{1,15}(\.[0-9]+)?', TRY_CAST(amount AS DOUBLE), NULL) AS amount,
        if(close_date SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(close_date AS DATE), NULL)
            AS close_date
    FROM texts LEFT JOIN spellings USING (spelling) LEFT JOIN funnel_stages USING (stage)
)
SELECT year(after.as_of) || 'Q' || quarter(after.as_of) AS fiscal_period, before.rep AS owner_id,
    count(*) AS n_due,
    count(*) - count(before.amount) AS n_unpriced,
    coalesce(sum(before.amount), 0) AS due_amount,
    coalesce(sum(before.amount * before.probability / 100), 0) AS forecast_amount,
    count(*) FILTER (after.status = 'won') AS n_won,
    count(*) FILTER (after.status = 'lost') AS n_lost,
    count(*) FILTER (coalesce(after.status, 'open') = 'open' AND after.close_date >= after.as_of)
        AS n_slipped,
    coalesce(sum(before.amount) FILTER (after.status = 'won'), 0) AS won_amount
FROM states AS before JOIN states AS after
    ON after.opportunity_id = before.opportunity_id
    AND after.as_of = before.as_of + INTERVAL 3 MONTH
WHERE before.status = 'open'
    AND before.close_date >= before.as_of AND before.close_date < after.as_of
GROUP BY ALL
