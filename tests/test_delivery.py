"""Tests for CRM delivery, using a fake CRM service that stores its records as files."""

import json
import uuid
from datetime import date, datetime

import pytest

from funnelscope.plans.published.delivery import crm_record_delivery
from funnelscope.plans.published.maintenance import upsert_owner_rates
from funnelscope.sinks import crm
from tests.support.compare import collect_sorted_tuples
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    BUYING,
    QUALIFIED,
    edit,
    make_rate_record,
    read_rows,
    write_warehouse,
)


@pytest.fixture
def service(tmp_path):
    """Return the fake CRM's records directory, call log directory and client class."""
    records_dir = tmp_path / "records"
    calls_dir = tmp_path / "calls"
    records_dir.mkdir()
    calls_dir.mkdir()

    class FakeCrmClient:
        def upsert(self, key_field, batch):
            ids = (
                uuid.uuid5(uuid.NAMESPACE_OID, record[key_field]).hex
                for record in batch
            )
            return list(map(self.write, ids, batch))

        def update(self, batch):
            return [self.write(record["Id"], record) for record in batch]

        def write(self, key, record):
            is_first_call = not any(calls_dir.glob(f"{key}.*"))
            (calls_dir / f"{key}.{uuid.uuid4().hex}").touch()
            if key == "refused" or (key == "locked" and is_first_call):
                code = "BAD_NUMBER" if key == "refused" else "ROW_LOCKED"
                return json.dumps({"success": False, "errors": [{"statusCode": code}]})
            (records_dir / key).write_text(json.dumps(record))
            if key == "unanswered" and is_first_call:
                raise TimeoutError
            return json.dumps({"success": True})

    return records_dir, calls_dir, FakeCrmClient


@pytest.fixture
def source(tmp_path):
    rates = {
        "unlogged": 0.5,
        "locked": 2 / 3,
        "refused": 100 / 3,
        "done": 0.5,
        "uncut": 1 / 3,
    }
    rates["unanswered"] = 0.25
    prior_records = [
        make_rate_record(key, rate, to_date=date(2016, 7, 7))
        for key, rate in rates.items()
    ]
    logged_attempts = [(key, "create", True) for key in ("done", "uncut", "unanswered")]
    logged_attempts.append(("unanswered", "update", False))
    return write_warehouse(
        tmp_path / "warehouse",
        field_history=[edit("a", "2016-01-01", QUALIFIED, BUYING)],
        published_rates=[
            *prior_records,
            make_rate_record("own", 0.5),
            make_rate_record("all", 0.5, owner_id=None),
        ],
        write_results=[
            {
                "attempt_id": attempt_id,
                "record_id": key,
                "operation": operation,
                "attempt_ts": datetime(2016, 9, 1),
                "response": json.dumps({"success": success}),
            }
            for attempt_id, (key, operation, success) in enumerate(logged_attempts)
        ],
    )


def test_sends_only_pending_records_and_retries_transient_errors(
    spark, source, service, target
):
    records_dir, calls_dir, client_cls = service
    result = crm_record_delivery(
        spark, source, target, connect=client_cls, pause_seconds=0
    )
    assert collect_sorted_tuples(
        result, "record_id", "operation", "outcome", "status_code"
    ) == [
        ("locked", "update", "success", None),
        ("refused", "update", "failed", "BAD_NUMBER"),
        ("unanswered", "update", "success", None),
        ("uncut", "update", "success", None),
    ]
    attempts = dict(collect_sorted_tuples(result, "record_id", "n_attempts"))
    assert [attempts[key] for key in ("refused", "locked", "unanswered")] == [1, 2, 2]
    assert (
        json.loads((records_dir / "uncut").read_text())["ConversionRate__c"] == 0.3333
    )

    first_run_calls = set(calls_dir.iterdir())
    rerun_result = crm_record_delivery(
        spark, source, target, connect=client_cls, pause_seconds=0
    )
    assert set(calls_dir.iterdir()) == first_run_calls and collect_sorted_tuples(
        rerun_result
    ) == collect_sorted_tuples(result)


def test_creates_only_missing_rates_without_duplicates(spark, source, service, target):
    records_dir, _, client_cls = service
    preloaded_paths = {
        records_dir / row["record_id"] for row in read_rows(source, "published_rates")
    }
    for path in preloaded_paths:
        path.write_text("{}")
    upsert_owner_rates(spark, source, target)
    options = {"connect": client_cls, "anchor": date(2016, 9, 1), "pause_seconds": 0}
    with stopped_at_commit(1):
        crm_record_delivery(spark, source, target, **options)
    crm_record_delivery(spark, source, target, **options)

    created_records = [
        json.loads(path.read_text())
        for path in set(records_dir.iterdir()) - preloaded_paths
    ]
    rate_keys = [
        (record["Rep__c"], record["FromStage__c"]) for record in created_records
    ]
    assert len(rate_keys) == len(set(rate_keys)) == 6
    assert {("u1", BUYING), (None, BUYING)} < set(rate_keys)
    assert all(stage != QUALIFIED for _, stage in rate_keys)
    recomputed = json.loads((records_dir / "own").read_text())
    assert (recomputed["ConversionRate__c"], recomputed["Denominator__c"]) == (1.0, "1")


def test_restart_does_not_resend_committed_records(
    spark, service, tmp_path, monkeypatch
):
    monkeypatch.setattr(crm, "RECORDS_PER_WAVE", 10)
    records_dir, calls_dir, client_cls = service
    rates = [make_rate_record(f"r{i}", 1 / 3) for i in range(30)]
    job_args = (
        spark,
        write_warehouse(tmp_path / "in", published_rates=rates),
        str(tmp_path / "out"),
    )
    with stopped_at_commit(2):
        crm_record_delivery(*job_args, connect=client_cls)
    committed_ids = collect_sorted_tuples(
        crm.delivery_log(spark, f"{job_args[2]}/delivery_log").read(), "record_id"
    )
    crm_record_delivery(*job_args, connect=client_cls)
    assert len(list(records_dir.iterdir())) == 30
    assert committed_ids and all(
        len(list(calls_dir.glob(f"{key}.*"))) == 1 for (key,) in committed_ids
    )


def test_resends_rate_that_reverts_to_previous_value(spark, service, tmp_path, target):
    records_dir, _, client_cls = service
    for week, rate in enumerate([0.25, 0.5, 0.25]):
        untruncated_rates = [make_rate_record("r", rate + 0.00001)]
        source = write_warehouse(
            tmp_path / f"week-{week}", published_rates=untruncated_rates
        )
        crm_record_delivery(spark, source, target, connect=client_cls)
        assert json.loads((records_dir / "r").read_text())["ConversionRate__c"] == rate
