"""Tests for file-based ingestion, using real files with synthetic data and corruption."""

import csv
from collections import Counter
from datetime import date, datetime
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest

from funnelscope.plans.exports import audits, loading, reports
from funnelscope.plans.rates.ranges import rate_table_from_csv
from funnelscope.sources.csv_exports import read_export_lines
from funnelscope.sources.schemas import SCHEMAS, SchemaError
from funnelscope.streaming import ingest as streaming_ingest
from funnelscope.streaming.ingest import stream_workbook_ingest
from tests.support.compare import (
    query_with_definitions,
    assert_matches_sql_definition,
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.stops import stopped_at_commit
from tests.support.metrics import recorded_stages, run_and_measure
from tests.support.tables import (
    BUYING,
    LOST,
    QUALIFIED,
    edit,
    read_rows,
    write_warehouse,
)
from tests.support.workbooks import (
    HEADER,
    reference_read_workbook,
    workbook,
    build_workbook_parts,
    zip_parts,
)

NOON = datetime(2016, 3, 1, 12, 0, 1)
PARTNER_REPORT = (
    "\ufeffOpportunity Name,Opportunity ID,Partner,Partner Role,Account Name,Billing Country,"
    "Created Date\r\n"
    '"Gears, Inc. ""North""",via partner,P1,Agent,Gears,North,1/2/2015\r\n'
    '"Gears, Inc. ""North""",via partner,P2,Agent,Gears,North,1/2/2015\r\n'
    "No country,direct,P1,Agent,Gears,,1/2/2015\r\n"
    ",,,,,,\r\n"
    "End of report\r\n"
)


def make_stage_advance_row(deal_id):
    return [deal_id, "StageName", "Qualification", BUYING, NOON]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "drop").mkdir()
    return tmp_path / "drop"


@pytest.fixture
def partner_report(tmp_path):
    (tmp_path / "partners.csv").write_bytes(PARTNER_REPORT.encode())
    return str(tmp_path / "partners.csv")


@pytest.fixture(scope="module")
def csv_folder(awkward, tmp_path_factory):
    """Write the edge-case warehouse's exports as CSV files, alternating CRLF and LF endings."""
    folder = tmp_path_factory.mktemp("csv")
    rows_by_file = groupby(read_rows(awkward, "export_lines"), itemgetter("file_name"))
    for i, (name, rows) in enumerate(rows_by_file):
        line_ending = "\n" if i % 2 else "\r\n"
        (folder / name).write_bytes(
            "".join(row["line"] + line_ending for row in rows).encode()
        )
    return str(folder)


def read_report(folder):
    files = sorted(Path(folder).glob("*.csv"))
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, awkward, csv_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines_df = (
        read_export_lines(session, csv_folder).filter("line_no > 1").drop("layout")
    )
    archived_rows = read_rows(awkward, "export_lines")
    assert_same_rows(lines_df, [row for row in archived_rows if row["line_no"] > 1])


def test_line_numbering_shuffles_only_above_broadcast_threshold(shuffling, csv_folder):
    broadcast_df = read_export_lines(shuffling, csv_folder).drop("layout")
    assert run_and_measure(broadcast_df).shuffles == []
    shuffled_df = read_export_lines(shuffling, csv_folder, broadcast_blocks=0).drop(
        "layout"
    )
    assert run_and_measure(shuffled_df).shuffled_with("line:") == broadcast_df.count()
    assert_same_rows(shuffled_df, broadcast_df)


def test_line_numbering_fails_if_file_splits_change_between_passes(spark, csv_folder):
    session = spark.newSession()
    lines_df = read_export_lines(session, csv_folder)
    session.conf.set("spark.sql.files.maxPartitionNum", "1")
    with pytest.raises(Exception, match="split anew"):
        lines_df.collect()


@pytest.mark.parametrize(
    "job", [loading.scan_history_csv, audits.export_rejects, audits.normalize_headers]
)
def test_csv_folder_input_matches_archived_exports(spark, awkward, csv_folder, job):
    assert_matches_sql_definition(
        job(spark, awkward, csv_folder=csv_folder), awkward, job.__name__
    )


def test_loss_analysis_writes_sorted_reports_and_rejected_lines(
    spark, awkward, csv_folder, target
):
    result = reports.loss_analysis_report(spark, awkward, target, csv_folder=csv_folder)
    assert_matches_sql_definition(result, awkward, "loss_analysis_report")
    for name in ("losses_by_year", "losses_by_quarter"):
        keys = [tuple(row.values())[:3] for row in read_report(f"{target}/{name}")]
        assert keys and keys == sorted(keys)
    assert_matches_sql_definition(
        spark.read.parquet(f"{target}/rejected_lines"), awkward, "export_rejects"
    )


def test_partner_report_columns_are_resolved_by_header(spark, empty, partner_report):
    ids_df = loading.scan_partner_ids(spark, empty, partner_report=partner_report)
    assert collect_sorted_tuples(ids_df) == [("via partner", 2)]
    Path(partner_report).write_text("Opportunity ID,Partner\r\nx,y\r\n")
    with pytest.raises(SchemaError, match="PartnerRole"):
        loading.scan_partner_ids(spark, empty, partner_report=partner_report)


def test_workbooks_round_trip_across_string_formats_and_date_systems(
    spark, empty, folder
):
    special_chars = ' <a & "b">,\r\nÆ商 '
    long_text = "x" * 30_000
    afternoon = datetime(2016, 3, 4, 13, 5)
    empty_cells = [None] * 22
    rows = [
        [*HEADER, "Probability (%)", *empty_cells, "Created Date"],
        ["a", "StageName", special_chars, None, NOON, 20, *empty_cells, "1/2/15"],
        [],
        ["b", None, "", long_text, "3/4/2016 1:05 PM", 20.5],
        ["digits as text", None, None, None, "42438"],
        [None, "no id", None, None, NOON],
    ]
    expected = []
    for string_format, from_1904 in [
        ("shared", False),
        ("inline", True),
        ("runs", False),
    ]:
        name = f"{string_format} +%20.xlsx"
        (folder / name).write_bytes(
            workbook(rows, text=string_format, from_1904=from_1904)
        )
        expected.append(
            (name, "Edits", 2, special_chars, None, NOON, 20, date(2015, 1, 2))
        )
        expected.append((name, "Edits", 4, None, long_text, afternoon, None, None))
    loaded_df = loading.scan_workbooks(spark, empty, workbook_folder=str(folder))
    columns = ["old_value", "new_value", "edit_ts", "probability", "created_date"]
    assert_same_rows(
        loaded_df.select("file_name", "sheet_name", "row_no", *columns), expected
    )


def test_unreadable_workbooks_are_rejected_without_partial_loads(
    spark, empty, folder, target
):
    long_sheet = [
        HEADER,
        *(make_stage_advance_row(f"d{n}") for n in range(4_500)),
        ["Footer"],
    ]
    parts = build_workbook_parts({"Edits": long_sheet})
    sheet_path = "xl/worksheets/sheet1.xml"
    files = {
        "long": zip_parts(parts),
        "header only": workbook([HEADER]),
        "cover first": zip_parts(
            build_workbook_parts({"Cover": [["Report"]], "Edits": long_sheet[:3]})
        ),
        "cut off": zip_parts(parts)[:-40],
        "sheet cut off": zip_parts({**parts, sheet_path: parts[sheet_path][:-500]}),
        "sheet missing": zip_parts(
            {name: xml for name, xml in parts.items() if name != sheet_path}
        ),
        "row out of range": zip_parts(
            {**parts, sheet_path: parts[sheet_path].replace('"2"', f'"{10**30}"')}
        ),
        "other zip": zip_parts({"readme.txt": "hello"}),
        "text": b"The export failed",
    }
    for name, content in files.items():
        (folder / f"{name}.xlsx").write_bytes(content)
    audit_rows = collect_dicts(
        audits.workbook_sheet_audit(spark, empty, workbook_folder=str(folder))
    )
    get_audit_fields = itemgetter("status", "sheet_names", "n_rows", "n_usable")
    assert {
        Path(row["file_name"]).stem: get_audit_fields(row) for row in audit_rows
    } == {
        **dict.fromkeys(files, ("unreadable", None, None, None)),
        "long": ("ok", "Edits", 4_501, 4_500),
        "header only": ("ok", "Edits/Notes", 0, 0),
        "cover first": ("bad_header", "Cover/Edits", None, None),
    }
    loaded_df = loading.scan_workbooks(
        spark, empty, target, workbook_folder=str(folder)
    )
    assert loaded_df.count() == 4_500
    reason_counts_df = (
        spark.read.parquet(f"{target}/rejected_sheet_rows").groupBy("reason").count()
    )
    assert dict(collect_sorted_tuples(reason_counts_df)) == {
        "unreadable": 6,
        "bad_header": 1,
        "no_rows": 1,
        "bad_date": 1,
    }


def test_clean_csv_round_trips_and_feeds_range_report(
    spark, empty, folder, partner_report, target
):
    special_chars = ' "x",\\\r\ny\n'
    edge_case_row = ["odd", None, "Rep A", special_chars, NOON]
    rows = [
        HEADER,
        make_stage_advance_row("direct"),
        make_stage_advance_row("via partner"),
        edge_case_row,
    ]
    (folder / "a.xlsx").write_bytes(workbook(rows))
    for _ in range(2):
        clean_df = loading.clean_workbook_exports(
            spark,
            empty,
            target,
            workbook_folder=str(folder),
            partner_report=partner_report,
        )
    assert collect_sorted_tuples(
        clean_df, "opportunity_id", "old_value", "new_value"
    ) == [
        ("direct", QUALIFIED, BUYING),
        ("odd", "Created", special_chars),
    ]
    last_month = {"from_months_ago": 1, "to_months_ago": 0, "today": NOON.date()}
    rates_df = rate_table_from_csv(
        spark, empty, clean_csv=f"{target}/clean_history_csv", **last_month
    )
    assert collect_sorted_tuples(
        rates_df.filter("numerator > 0"), "stage", "denominator"
    ) == [(QUALIFIED, 1)]


def test_interrupted_report_resumes_from_csv_and_next_run_reloads_input(
    spark, empty, folder, target
):
    def run_and_get_qualified_counts():
        rates_df = reports.workbook_rate_report(
            spark, empty, target, workbook_folder=str(folder)
        )
        return collect_sorted_tuples(
            rates_df.filter(f"stage = '{QUALIFIED}'"), "numerator", "denominator"
        )

    (folder / "a.xlsx").write_bytes(workbook([HEADER, make_stage_advance_row("a")]))
    with stopped_at_commit(2):
        run_and_get_qualified_counts()
    (folder / "b.xlsx").write_bytes(
        workbook([HEADER, ["b", "Other", QUALIFIED, LOST, NOON]])
    )
    assert run_and_get_qualified_counts() == [(1, 1)]
    assert run_and_get_qualified_counts() == [(1, 2)]


def test_stream_ingests_files_exactly_once_across_restarts(
    spark, empty, folder, partner_report, target
):
    def ingest():
        input_paths = {"workbook_folder": str(folder), "partner_report": partner_report}
        return stream_workbook_ingest(
            spark, empty, target, **input_paths, files_per_batch=2
        )

    (folder / "a.xlsx").write_bytes(
        workbook(
            [HEADER, make_stage_advance_row("a"), make_stage_advance_row("via partner")]
        )
    )
    (folder / "broken.xlsx").write_bytes(b"PK")
    with stopped_at_commit(2):
        ingest()
    (folder / "b.xlsx").write_bytes(
        workbook([HEADER, make_stage_advance_row("a"), make_stage_advance_row("a")])
    )
    ingest()
    assert collect_sorted_tuples(ingest()) == [
        ("a.xlsx", BUYING, 1, 0, NOON),
        ("b.xlsx", BUYING, 2, 0, NOON),
    ]


def test_partner_report_is_not_reshuffled_per_micro_batch(spark, folder, tmp_path):
    default_row = dict.fromkeys(SCHEMAS["partner_report"], "x")
    report_rows = [{**default_row, "opportunity_id": f"p{n}"} for n in range(1_000)]
    source = write_warehouse(tmp_path / "in", partner_report=report_rows)
    for n in range(4):
        (folder / f"{n}.xlsx").write_bytes(
            workbook(
                [HEADER, make_stage_advance_row("a"), make_stage_advance_row(f"p{n}")]
            )
        )
    with recorded_stages(spark) as stages:
        result = stream_workbook_ingest(
            spark, source, workbook_folder=str(folder), files_per_batch=1
        )
    assert collect_sorted_tuples(result, "file_name", "n_rows") == [
        (f"{n}.xlsx", 1) for n in range(4)
    ]
    assert sum(stage.shuffled_rows for stage in stages) < 2.1 * len(report_rows)


def test_file_listing_does_not_launch_one_task_per_file(spark, empty, folder):
    n_cores = spark.sparkContext.defaultParallelism
    for n in range(n_cores + 40):
        (folder / f"{n}.xlsx").write_bytes(
            workbook([HEADER, make_stage_advance_row("a")])
        )
    with recorded_stages(spark) as stages:
        result = stream_workbook_ingest(spark, empty, workbook_folder=str(folder))
    assert result.count() == n_cores + 40
    assert [stage.n_tasks for stage in stages if stage.name.startswith("Listing")] == [
        n_cores
    ]


def test_running_stream_reloads_changed_partner_report(
    spark, empty, folder, tmp_path, monkeypatch
):
    report_path = tmp_path / "partners 100%.csv"
    original_reader = streaming_ingest.partner_rows
    versions = iter([PARTNER_REPORT, PARTNER_REPORT.replace("via partner", "a")])

    def replace_and_read(*args):
        report_path.write_bytes(next(versions).encode())
        return original_reader(*args)

    monkeypatch.setattr(streaming_ingest, "partner_rows", replace_and_read)
    rows = [
        HEADER,
        make_stage_advance_row("a"),
        make_stage_advance_row("a"),
        make_stage_advance_row("via partner"),
    ]
    for name in ("a.xlsx", "b.xlsx"):
        (folder / name).write_bytes(workbook(rows))
    input_paths = {"workbook_folder": str(folder), "partner_report": str(report_path)}
    result = stream_workbook_ingest(spark, empty, **input_paths, files_per_batch=1)
    assert collect_sorted_tuples(result, "n_rows") == [(1,), (2,)]


class TestSampleWorkbooks:
    """Compare the workbook jobs with a naive reference reader plus the SQL definitions."""

    @pytest.fixture(scope="class")
    @staticmethod
    def books(sample):
        files = read_rows(sample, "workbooks")
        return {
            row["file_name"]: reference_read_workbook(row["content"]) for row in files
        }

    @pytest.fixture(scope="class")
    @staticmethod
    def records(books):
        return [
            {**row, "file_name": name, "sheet_name": book[0][0]}
            for name, book in books.items()
            for row in (book and book[1]) or []
            if row.get("OpportunityID") and row["EditDate"]
        ]

    @pytest.fixture(scope="class")
    @staticmethod
    def direct(sample, records, tmp_path_factory):
        """Build a warehouse from non-partner sheet rows; `event_seq` is the index in `records`."""
        partner_deal_ids = {
            row["opportunity_id"]
            for row in query_with_definitions(sample, "FROM partner_rows")
        }
        columns = ["OpportunityID", "EditDate", "OldValue", "NewValue", "FieldEvent"]
        history = [
            {**edit(*map(row.get, columns)), "event_seq": i}
            for i, row in enumerate(records)
            if row["OpportunityID"] not in partner_deal_ids
        ]
        folder = tmp_path_factory.mktemp("sheets")
        noise_values = read_rows(sample, "noise_values")
        return write_warehouse(folder, field_history=history, noise_values=noise_values)

    def test_typed_rows(self, spark, sample, records):
        def to_typed_row(row):
            percent = row.get("Probability(%)")
            return (
                *map(
                    row.get,
                    [
                        "file_name",
                        "sheet_name",
                        "row_no",
                        "OpportunityID",
                        "FieldEvent",
                    ],
                ),
                *map(row.get, ["OldValue", "NewValue", "EditDate", "StageName"]),
                row["CreatedDate"] and row["CreatedDate"].date(),
                row.get("Name"),
                int(percent) if percent in range(101) else None,
                row.get("AccountCountry"),
                row["StageChangeDate"] and row["StageChangeDate"].date(),
            )

        assert_same_rows(
            loading.scan_workbooks(spark, sample), list(map(to_typed_row, records))
        )

    def test_audit(self, spark, sample, books, records):
        usable_counts = Counter(row["file_name"] for row in records)
        audit_rows = collect_dicts(audits.workbook_sheet_audit(spark, sample))
        assert len(audit_rows) == len(books)
        for row in audit_rows:
            sheets, rows = books[row["file_name"]] or (None, None)
            assert row["sheet_names"] == (sheets and "/".join(sheets))
            expected_counts = (
                (None, None)
                if rows is None
                else (len(rows), usable_counts[row["file_name"]])
            )
            assert (row["n_rows"], row["n_usable"]) == expected_counts

    def test_clean_rows(self, spark, sample, records, direct):
        value_columns = [
            "opportunity_id",
            "event",
            "field_event",
            "old_value",
            "new_value",
        ]
        get_source_location = itemgetter("file_name", "row_no")
        expected = [
            (
                *get_source_location(records[row["event_seq"]]),
                *map(row.get, value_columns),
            )
            for row in query_with_definitions(direct, "FROM cleaned")
        ]
        clean_df = loading.clean_workbook_exports(spark, sample)
        assert_same_rows(
            clean_df.select("file_name", "row_no", *value_columns), expected
        )
        streamed_rows = collect_sorted_tuples(
            stream_workbook_ingest(spark, sample), "file_name", "new_value", "n_rows"
        )
        assert {row[:2]: row[2] for row in streamed_rows} == Counter(
            (r[0], r[-1]) for r in expected
        )

    def test_rate_report(self, spark, sample, direct, tmp_path):
        history = read_rows(direct, "field_history")
        relabeled_history = [{**row, "field_event": "StageName"} for row in history]
        noise_values = read_rows(sample, "noise_values")
        source = write_warehouse(
            tmp_path, field_history=relabeled_history, noise_values=noise_values
        )
        report_df = reports.workbook_rate_report(spark, sample)
        assert_matches_sql_definition(report_df, source, "rate_table_for_range")

    def test_consolidation(self, spark, sample, records):
        query = "SELECT opportunity_id, edit_ts, field_event, old_value, new_value, file_name"
        columns = [
            "OpportunityID",
            "EditDate",
            "FieldEvent",
            "OldValue",
            "NewValue",
            "file_name",
        ]
        csv_rows = collect_sorted_tuples(
            query_with_definitions(sample, f"{query} FROM export_records")
        )
        files_by_key = {}
        for deal_id, edit_ts, *values, name in csv_rows + [
            list(map(row.get, columns)) for row in records
        ]:
            files_by_key.setdefault((deal_id, edit_ts.date(), *values), []).append(name)
        expected = [
            (*key, len(names), len(set(names)), min(names))
            for key, names in files_by_key.items()
        ]
        assert_same_rows(loading.consolidate_exports(spark, sample), expected)


@pytest.mark.parametrize("warehouse", ["sample", "empty"])
def test_workbook_cleaning_report_matches_written_rows(
    spark, request, target, warehouse
):
    clean_df = loading.clean_workbook_exports(
        spark, request.getfixturevalue(warehouse), target
    )
    report = spark.read.json(f"{target}/workbook_cleaning_report").first()
    values = [
        value
        for row in collect_sorted_tuples(clean_df, "old_value", "new_value")
        for value in row
    ]
    assert (report.n_edits, report.n_filled) == (
        len(values) / 2,
        values.count("Created"),
    )
