-- Terms that the definitions of the jobs share.
WITH spellings AS (
    SELECT DISTINCT unnest([stage, former_name]) AS spelling, stage, ordinal, status
    FROM funnel_stages
),
rated AS (SELECT * FROM funnel_stages WHERE ordinal BETWEEN 1 AND 6),
open_stages AS (SELECT * FROM funnel_stages WHERE status = 'open'),
weeks AS (SELECT DATE '2016-09-01' - 7 * CAST(n AS INT) AS to_date FROM range(53) AS back(n)),

tracked AS (
    SELECT * FROM field_history
    WHERE field_event IN
        ('StageName', 'created', 'Created by lead convert', 'opportunityCreatedFromLead')
),
reported_deals AS (
    SELECT * FROM opportunities JOIN owners USING (owner_id) WHERE deal_type = 'New Business'
),
partner_rows AS (SELECT * FROM partner_report WHERE COLUMNS(*) <> ''),

-- The whole log with clean values, its ordinals and its fiscal calendar.
cleaned AS (
    SELECT
        h.* REPLACE (
            coalesce(was.stage, h.old_value, 'Created') AS old_value,
            coalesce(now.stage, h.new_value, 'Created') AS new_value
        ),
        was.ordinal AS old_ordinal,
        now.ordinal AS new_ordinal,
        if(field_event IN ('Created.', 'Created by lead convert', 'opportunityCreatedFromLead'),
            'opp_created', 'stage_change') AS event,
        CAST(year(edit_ts + INTERVAL 3 MONTH) AS INT) AS fiscal_year,
        CAST(quarter(edit_ts + INTERVAL 3 MONTH) AS INT) AS fiscal_quarter,
        fiscal_year || 'Q' || fiscal_quarter AS fiscal_period
    FROM (
        SELECT * REPLACE (
            if(old_value IN (FROM noise_values) OR new_value IN (FROM noise_values),
                NULL, old_value) AS old_value
        )
        FROM field_history
    ) AS h
    LEFT JOIN spellings AS was ON was.spelling = h.old_value
    LEFT JOIN spellings AS now ON now.spelling = h.new_value
),
clean_tracked AS (SELECT * FROM cleaned SEMI JOIN tracked USING (event_seq)),
timed AS (
    SELECT *, CAST(coalesce(date_diff('day', lag(edit_ts) OVER deal, edit_ts), 0) AS INT)
        AS days_in_stage
    FROM (SELECT DISTINCT * FROM clean_tracked)
    WINDOW deal AS (PARTITION BY opportunity_id ORDER BY edit_ts, event_seq)
),
losses AS (
    SELECT * FROM timed WHERE new_ordinal < 0 OR (old_ordinal = 2 AND new_ordinal = 1)
),

-- A tracked edit once for each rated stage that it has as old or new value.
touches AS (
    SELECT c.*, stage, ordinal,
        coalesce(old_value = stage AND new_ordinal > ordinal, false) AS advances
    FROM clean_tracked AS c JOIN rated ON stage IN (old_value, new_value)
),
weekly_touches AS (
    SELECT *, CAST(edit_ts AS DATE) <= to_date - INTERVAL 3 MONTH AS admitted
    FROM touches JOIN weeks ON edit_ts BETWEEN to_date - INTERVAL 12 MONTH AND to_date
),
-- The weekly cohorts of deals of any type or owner, and the latest cohorts of reported deals.
weekly_members AS (
    SELECT to_date, stage, opportunity_id,
        min(edit_ts) AS first_touch_ts, min(edit_ts) FILTER (advances) AS converted_ts
    FROM weekly_touches GROUP BY ALL HAVING bool_or(admitted)
),
members AS (
    SELECT * FROM weekly_members JOIN reported_deals USING (opportunity_id)
    WHERE to_date = DATE '2016-09-01'
),
weekly_rates AS (
    SELECT to_date, stage, to_stage, ordinal,
        count(converted_ts) / greatest(count(opportunity_id), 1) AS conversion_rate,
        count(converted_ts) AS numerator, count(opportunity_id) AS denominator
    FROM (FROM weeks, rated)
    LEFT JOIN (FROM weekly_members SEMI JOIN reported_deals USING (opportunity_id))
        USING (to_date, stage)
    GROUP BY ALL
),
latest_rates AS (SELECT * FROM weekly_rates WHERE to_date = DATE '2016-09-01'),
owner_rates AS (
    SELECT owner_id, owner_name, stage, count(converted_ts) / count(*) AS conversion_rate,
        count(converted_ts) AS numerator, count(*) AS denominator
    FROM members GROUP BY ALL
),

-- Distinct edits of the stage field under today's stage names; staff names are not scrubbed.
moves AS (
    SELECT DISTINCT
        h.* REPLACE (
            coalesce(was.stage, old_value) AS old_value, coalesce(now.stage, new_value) AS new_value
        ),
        was.ordinal AS old_ordinal, now.ordinal AS new_ordinal
    FROM field_history AS h
    LEFT JOIN spellings AS was ON was.spelling = h.old_value
    LEFT JOIN spellings AS now ON now.spelling = h.new_value
    WHERE field_event = 'StageName'
),
arrivals AS (
    SELECT opportunity_id, event_seq, edit_ts, loaded_ts, stage, ordinal, status,
        row_number() OVER (PARTITION BY opportunity_id ORDER BY edit_ts, event_seq) AS arrival_no
    FROM moves JOIN funnel_stages ON stage = new_value
),
numbered_moves AS (
    SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY edit_ts, event_seq) AS move_no
    FROM moves
),
stays AS (
    SELECT *, lead(valid_from) OVER deal AS valid_to, lead(stage) OVER deal AS next_stage,
        CAST(date_diff('day', valid_from, lead(valid_from) OVER deal) AS INT) AS days
    FROM (
        SELECT opportunity_id, 1 AS stay_no,
            if(move_no IS NULL, coalesce(spellings.stage, current_stage), old_value) AS stage,
            least(created_ts, edit_ts) AS valid_from
        FROM opportunities
        LEFT JOIN (FROM numbered_moves WHERE move_no = 1) USING (opportunity_id)
        LEFT JOIN spellings ON spelling = current_stage
        UNION ALL
        SELECT opportunity_id, move_no + 1, new_value, edit_ts
        FROM numbered_moves SEMI JOIN opportunities USING (opportunity_id)
    )
    WINDOW deal AS (PARTITION BY opportunity_id ORDER BY stay_no)
),

-- Exported lines as cells, then as records with the reason, if any, for rejecting them.
split_lines AS (
    SELECT *, if(
        regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),)+'),
        [
            if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ],
        NULL) AS cells
    FROM (
        SELECT *, if(line_no = 1 AND line[1] = chr(65279), line[2:], line) AS content
        FROM export_lines
    )
),
headers AS (
    SELECT file_name, cells AS raw_names,
        [translate(cell, ' /\', '') FOR cell IN cells] AS names,
        [name FOR name IN names IF name <> ''] AS given_names,
        list_has_all(names, ['OpportunityID', 'FieldEvent', 'OldValue', 'NewValue', 'EditDate'])
            AND len(given_names) = list_unique(given_names) AS is_valid
    FROM split_lines WHERE line_no = 1
),
judged_lines AS (
    SELECT file_name, line_no, line, names,
        [nullif(cell, '') FOR cell IN cells] AS texts,
        [
            CASE
                WHEN cell SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
                    THEN try_strptime(cell, '%Y-%m-%d %H:%M:%S')
                WHEN cell SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d [AP]M'
                    THEN try_strptime(cell, '%m/%d/%Y %I:%M %p')
                WHEN cell SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(cell, '%m/%d/%Y')
                WHEN cell SIMILAR TO '\d\d?/\d\d?/\d\d'
                    THEN try_strptime(cell[:-3] || '20' || cell[-2:], '%m/%d/%Y')
            END
            FOR cell IN cells
        ] AS times,
        texts[list_position(names, 'OpportunityID')] AS opportunity_id,
        texts[list_position(names, 'FieldEvent')] AS field_event,
        texts[list_position(names, 'OldValue')] AS old_value,
        texts[list_position(names, 'NewValue')] AS new_value,
        times[list_position(names, 'EditDate')] AS edit_ts,
        CASE
            WHEN is_valid IS NOT TRUE THEN 'bad_header'
            WHEN line = '' THEN 'blank'
            WHEN len(cells) IS DISTINCT FROM len(names) THEN 'malformed'
            WHEN opportunity_id IS NULL THEN 'no_id'
            WHEN edit_ts IS NULL THEN 'bad_date'
        END AS reason
    FROM split_lines LEFT JOIN headers USING (file_name)
    WHERE line_no > 1
),
export_records AS (SELECT * FROM judged_lines WHERE reason IS NULL),
clean_export_records AS (
    SELECT
        r.* REPLACE (
            if(old_value IN (FROM noise_values) OR new_value IN (FROM noise_values), 'Created',
                coalesce(was.stage, old_value, 'Created')) AS old_value,
            coalesce(now.stage, new_value, 'Created') AS new_value
        ),
        year(edit_ts + INTERVAL 3 MONTH) AS fiscal_year,
        fiscal_year || 'Q' || quarter(edit_ts + INTERVAL 3 MONTH) AS fiscal_period
    FROM export_records AS r
    LEFT JOIN spellings AS was ON was.spelling = r.old_value
    LEFT JOIN spellings AS now ON now.spelling = r.new_value
    WHERE field_event IS DISTINCT FROM 'SDR Created By'
),

-- Published records with their cut rate and their counts' ratio as text, and the CRM's replies.
figures AS (
    SELECT *,
        if(isfinite(conversion_rate) AND abs(conversion_rate) < 1e15,
            CAST(trunc(TRY_CAST(conversion_rate AS DECIMAL(30, 12)) * 10000) AS DOUBLE) / 10000,
            conversion_rate) AS cut_rate,
        if(denominator = 0, 0,
            (abs(CAST(numerator AS HUGEINT)) * 2000000000000 + abs(denominator))
                // (2 * abs(denominator))) AS trillionths,
        if(sign(numerator) * sign(denominator) < 0, '-', '') || trillionths // 1000000000000 || '.'
            || coalesce(
                nullif(rtrim(lpad(CAST(trillionths % 1000000000000 AS TEXT), 12, '0'), '0'), ''),
                '0') AS ratio_text
    FROM published_rates
),
current_records AS (
    SELECT *, count(*) OVER rate AS n_versions FROM published_rates
    WINDOW rate AS (PARTITION BY owner_id, to_date, from_stage)
    QUALIFY row_number() OVER (rate ORDER BY report_date DESC, record_id DESC) = 1
),
attempts AS (
    SELECT DISTINCT attempt_id, record_id, operation, attempt_ts,
        if(json_valid(response), response, NULL) AS reply,
        CASE CAST(json_extract(reply, '$.success') AS TEXT)
            WHEN 'true' THEN 'success' WHEN 'false' THEN 'failed' ELSE 'unreadable'
        END AS outcome
    FROM write_results
)
