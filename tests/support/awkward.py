"""Generate a random synthetic warehouse that consists mostly of edge cases.

The edit log is skewed: one deal accounts for a third of the rows, many with the same timestamp,
and one edit is duplicated hundreds of times. Timestamps cluster around midnight, month ends and
window boundaries.
"""

from __future__ import annotations

import csv
import io
import math
from datetime import date, datetime, timedelta
from random import Random

from funnelscope import STANDARD_FUNNEL
from tests.support.tables import NOISE_VALUES, make_deal, edit

_STAGES = list(STANDARD_FUNNEL.spellings)
_EDGE_CASE_VALUES = [
    None,
    None,
    "",
    "Created",
    "qualified",
    "Qualified ",
    "\xa0Short List",
    "Re-Qualify",
]
_NAMES = [
    *NOISE_VALUES,
    "rep a",
    "Ren B",
    "Émile Vask",
    "Emile Vask",
    "emil vask",
    "Zo",
    "",
    None,
]
_CREATION_FIELDS = [
    "created",
    "Created.",
    "Created by lead convert",
    "opportunityCreatedFromLead",
]
_OTHER_FIELDS = ["CloseDate", "stagename", "NextStep", None]
_OWNER_IDS = ["u1", "u1", "u1", "U1", "u2", "u3", "gone", None]
_OWNER_NAMES = {"u1": "Ann", "U1": "Ann", "u2": None, "u3": "", "u4": "Bo"}
_BOUNDARY_DATES = (
    "2012-02-29 2013-09-30 2013-10-01 2014-10-01 2015-02-28 2015-05-31 2015-08-31 2015-09-01 "
    "2015-09-30 2015-10-01 2015-10-17 2015-11-30 2016-02-28 2016-02-29 2016-03-01 2016-03-31 "
    "2016-05-31 2016-06-01 2016-06-02 2016-06-13 2016-06-30 2016-08-25 2016-09-01 2016-09-30"
).split()
_EDIT_GAPS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=10, microseconds=-1),
    timedelta(minutes=10),
    timedelta(days=1, seconds=-1),
    timedelta(days=1),
    timedelta(days=7),
    timedelta(days=7, seconds=1),
    timedelta(days=31),
    timedelta(days=90),
    timedelta(days=90, seconds=1),
    timedelta(days=200),
]
_CSV_HEADERS = [
    "Opportunity ID,Field / Event,Old Value,New Value,Edit Date",
    '\ufeff"Opportunity ID","Field / Event","Old Value","New Value","Edit Date",Name,Age',
    "Edit Date,Probability (%),New Value,Old\\Value,Field/Event,Created Date,OpportunityID,,",
    "Opportunity ID,Field / Event,Old Value,New Value,Edit Date,Stage Change Date,Opp. Name",
    "Opportunity ID,Field / Event,Old Value,OldValue,Old Value,New Value,Edit Date",
    "Opportunity ID,Field / Event,Old Value,New Value",
    'Opportunity ID,"Field / Event,Old Value,New Value,Edit Date',
]
_INVALID_DATES = [
    "",
    "2/30/2016",
    "13/1/2016",
    "1/1/2016 13:00 PM",
    "2016-02-03",
    " 1/1/2016",
    "42438",
]
_API_RESPONSES = [
    '{"id": "x", "success": true, "errors": []}',
    ' { "errors" : [ ] , "success" : true } ',
    '{"success": false, "errors": [{"statusCode": "ROW_LOCKED"}, {"statusCode": "OTHER"}]}',
    '{"success": false, "errors": [{"message": "no code"}, {"statusCode": "SECOND"}]}',
    '{"success": false, "errors": {"statusCode": "NOT_A_LIST"}}',
    '{"success": false, "errors": []}',
    '{"success": true, "errors": [{"statusCode": "WARNING"}]}',
    '{"success": "true"}',
    '{"success": 1}',
    '{"Success": true}',
    '{"success": true} and more',
    '{"success": true}, {"success": true}',
    '[{"success": true}]',
    "{'success': true}",
    '{"success": true, "errors": [',
    "{}",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    deal_ids = [f"{letter}{number}" for number in range(110) for letter in "dD"]
    return {
        "field_history": _random_history(random, deal_ids),
        "opportunities": [
            _random_deal(random, deal_id)
            for deal_id in ["flood", "idle", "Idle", *deal_ids[8:]]
        ],
        "owners": [
            {"owner_id": owner_id, "owner_name": name}
            for owner_id, name in _OWNER_NAMES.items()
        ],
        "partner_report": [_random_partner_row(random, deal_ids) for _ in range(120)],
        "export_lines": [
            row
            for index in range(21)
            for row in _random_csv_export(random, index, deal_ids)
        ],
        "published_rates": [_random_rate_record(random, index) for index in range(500)],
        "write_results": _add_duplicates(
            random, [_random_write_attempt(random, index) for index in range(600)]
        ),
    }


def _random_timestamp(random: Random) -> datetime:
    day = datetime.fromisoformat(random.choice(_BOUNDARY_DATES))
    if random.random() < 0.3:
        day = datetime(2012, 6, 1) + timedelta(days=random.randrange(1500))
    return day + timedelta(seconds=random.choice([0, 0, 1, -1, -300, 34_200]))


def _random_field_value(random: Random) -> str | None:
    return random.choice(
        _STAGES if random.random() < 0.85 else [*_EDGE_CASE_VALUES, *_NAMES]
    )


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = [
        *rows,
        *random.choices(rows, k=len(rows) // 8),
        *[rows[0]] * (len(rows) // 6),
    ]
    random.shuffle(with_duplicates)
    return with_duplicates


def _random_history(random: Random, deal_ids: list[str]) -> list[dict]:
    events = [("flood", datetime(2016, 2, 29))] * 400
    for deal_id in [*deal_ids, *["flood"] * 50]:
        edit_ts = _random_timestamp(random)
        for _ in range(random.randrange(1, 14)):
            events.append((deal_id, edit_ts))
            edit_ts += random.choice(_EDIT_GAPS)
    random.shuffle(events)
    rows = [edit("d20", "2016-01-05", "Qualified", "Closed Won")]
    for deal_id, edit_ts in events:
        field = random.choices(
            [
                "StageName",
                "Owner",
                "SDR Created By",
                random.choice(_CREATION_FIELDS + _OTHER_FIELDS),
            ],
            weights=[14, 2, 1, 3],
        )[0]
        candidates = {"Owner": _OWNER_IDS, "SDR Created By": _NAMES}.get(field)
        old_value, new_value = (
            random.choice(candidates) if candidates else _random_field_value(random)
            for _ in range(2)
        )
        loaded_ts = min(edit_ts + random.choice(_EDIT_GAPS), datetime(2016, 9, 30))
        rows.append(edit(deal_id, edit_ts, old_value, new_value, field, loaded_ts))
    return _add_duplicates(random, rows)


def _random_deal(random: Random, deal_id: str) -> dict:
    return make_deal(
        deal_id,
        owner_id="u1" if deal_id == "flood" else random.choice(_OWNER_IDS),
        deal_type=random.choice(
            ["New Business"] * 12 + ["New Business ", "Renewal", None]
        ),
        current_stage=_random_field_value(random),
        created_ts=_random_timestamp(random),
        last_modified_ts=_random_timestamp(random),
        account_country=random.choice(
            ["North"] * 6 + ["north", "South ", "", None, deal_id]
        ),
    )


def _random_partner_row(random: Random, deal_ids: list[str]) -> dict:
    row = {
        "opportunity_id": random.choice(deal_ids[:60])
        + random.choice(["", "", "", " "]),
        "opportunity_name": random.choice(
            ['A "big", deal', "two\nlines", " ", "back\\"]
        ),
        "partner": random.choice(["P1", "p1", "P2"]),
        "partner_role": "Agent",
        "account_name": "Account",
        "billing_country": "North",
        "created_date": random.choice(["1/2/2015", "12/31/2015", "2/30/2015"]),
    }
    if random.random() < 0.4:
        row[random.choice(list(row))] = random.choice([None, ""])
    return row


def _random_csv_export(
    random: Random, file_index: int, deal_ids: list[str]
) -> list[dict]:
    header = _CSV_HEADERS[file_index % len(_CSV_HEADERS)]
    columns = [cell.strip('\ufeff"').replace(" ", "") for cell in header.split(",")]
    lines = [header]
    for _ in range(500 if file_index == 0 else 40):
        buffer = io.StringIO()
        quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            _random_csv_cell(random, column, deal_ids) for column in columns
        )
        line = buffer.getvalue().removesuffix("\r\n")
        bad_lines = [
            "",
            "Footer",
            line + ",extra",
            line[: len(line) // 2],
            '"' + line,
            lines[-1],
        ]
        lines.append(random.choice(bad_lines) if random.random() < 0.15 else line)
    file_name = f"{'Export' if file_index % 2 else 'export'} {file_index}+%.csv"
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def _random_csv_cell(random: Random, column: str, deal_ids: list[str]) -> str:
    if "Date" in column:
        ts = _random_timestamp(random)
        month_day = f"{ts.month}/{ts.day}/"
        time_12h = f"{(ts.hour + 11) % 12 + 1}:{ts:%M} {'AM' if ts.hour < 12 else 'PM'}"
        valid_dates = [
            str(ts),
            f"{month_day}{ts.year}",
            f"{month_day}{ts:%y}",
            f"{month_day}{ts.year} {time_12h}",
        ]
        return random.choice(_INVALID_DATES if random.random() < 0.1 else valid_dates)
    if "Value" in column:
        return _random_field_value(random) or ""
    choices = {
        "OpportunityID": ["", *["flood"] * 15, *deal_ids[:30]],
        "Field/Event": ["StageName"] * 6 + ["SDR Created By", "Created.", ""],
        "Probability(%)": ["0", "50", "100", "101", "-1", "12.5", "n/a", " 5", ""],
    }
    return random.choice(
        choices.get(column, ["", " padded ", 'say "hi", twice', "null", "\\"])
    )


def _random_rate_record(random: Random, index: int) -> dict:
    stage = random.choice(
        ["Qualified"] * 3 + ["Short List", "Qualification", "Prospect"]
    )
    to_date = date(2016, 9, 1) - timedelta(weeks=random.randrange(14))
    to_date = random.choice([to_date] * 12 + [date(2016, 2, 29), date(2016, 8, 5)])
    numerator = random.randrange(-1, 9)
    denominator = random.randrange(-1, 12)
    edge_case_rates = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.57,
        1 / 30000,
        -0.33339,
        66.66667,
        1e300,
    ]
    label = STANDARD_FUNNEL.stage(stage).label
    return {
        "record_id": f"{random.choice('rR')}{index}",
        "owner_id": random.choice(_OWNER_IDS),
        "from_date": random.choice(
            [to_date - timedelta(days=366)] * 8 + [to_date, None]
        ),
        "to_date": to_date,
        "report_date": to_date + timedelta(days=random.randrange(2)),
        "from_stage": stage,
        "to_stage": random.choice([label] * 8 + [label.lower(), None]),
        "conversion_rate": (
            random.choice(edge_case_rates)
            if random.random() < 0.2
            else numerator / (denominator or 1)
        ),
        "numerator": random.choice([numerator] * 12 + [None]),
        "denominator": random.choice([denominator] * 12 + [None]),
    }


def _random_write_attempt(random: Random, attempt_id: int) -> dict:
    hours = random.choice([0, 6, 12, 24, 30, 50, 336])
    return {
        "attempt_id": attempt_id,
        "record_id": random.choice([None, "unknown", *(f"r{n}" for n in range(120))]),
        "operation": random.choice(["create", "update", "update"]),
        "attempt_ts": datetime(2016, 3, 12)
        + timedelta(hours=hours, seconds=-random.randrange(2)),
        "response": random.choice(_API_RESPONSES[:1] * 10 + _API_RESPONSES),
    }
