"""Map rate records to the CRM's schema and send them to its API."""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelscope.functions.columns import ColumnLike, alias_columns
from funnelscope.functions.numbers import ratio_text
from funnelscope.functions.parsing import UNREADABLE
from funnelscope.operators.published import RATE_KEY, with_outcome
from funnelscope.session import materialize, temporary_steps
from funnelscope.sinks.tables import VersionedTable

# The CRM object type for rate records, and its fields for our external key and the sales rep.
RECORD_TYPE = "Conversion_Rate__c"
KEY_FIELD = "SourceKey__c"
REP_FIELD = "Rep__c"

CREATE, UPDATE = "create", "update"
RECORDS_PER_CALL = 200
# Responses are logged after roughly this many records, which bounds the progress lost in a crash.
RECORDS_PER_WAVE = 1_000_000
# Error codes for which retrying the same request may succeed.
TRANSIENT_ERRORS = ("ROW_LOCKED", "CALL_QUOTA_SPENT")

_REQUEST_COLUMNS = ["record_id", "operation", "payload"]
_LOG_SCHEMA = "record_id string, operation string, payload string, attempt_ts timestamp_ntz, response string"


class CrmClient(Protocol):
    """An authenticated CRM connection. Calls return one JSON response per record, in order.

    A call whose outcome is unknown raises `OSError`.
    """

    def upsert(self, key_field: str, records: Sequence[dict]) -> Sequence[str | None]:
        """Create each record, or overwrite the existing record with the same `key_field`."""

    def update(self, records: Sequence[dict]) -> Sequence[str | None]:
        """Update the given fields of the records identified by `Id`."""


def build_create_payloads(
    records: DataFrame, *passthrough_columns: str, rate: ColumnLike | None = None
) -> DataFrame:
    """Map snapshot records to the CRM's field names, with metrics formatted as strings.

    The rate is formatted exactly from the counts, unless `rate` overrides it.
    """
    fields = alias_columns(
        FromDate__c="from_date",
        ToDate__c="to_date",
        ReportDate__c="report_date",
        FromStage__c="from_stage",
        ToStage__c="to_stage",
        ConversionRate__c=(
            ratio_text("numerator", "denominator") if rate is None else rate
        ),
        Numerator__c=F.col("numerator").cast("string"),
        Denominator__c=F.col("denominator").cast("string"),
        type=F.lit(RECORD_TYPE),
    )
    return records.select(*passthrough_columns, *fields)


def build_update_payloads(records: DataFrame) -> DataFrame:
    """Build payloads that update a published rate by record ID."""
    fields = alias_columns(
        Id="record_id", ConversionRate__c="conversion_rate", type=F.lit(RECORD_TYPE)
    )
    return records.select(*fields)


def source_key() -> Column:
    """Return a rate's external key, which the CRM uses to deduplicate resent records."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in RATE_KEY)))


def build_requests(
    new: DataFrame, corrected: DataFrame, recomputed: DataFrame
) -> DataFrame:
    """Build one request per record, with `record_id`, `operation` and `payload`.

    New records have no ID yet and are identified by `source_key`. Corrected records update only
    the rate, while recomputed records update all metrics.
    """

    def to_requests(payloads: DataFrame, id_column: str, operation: str) -> DataFrame:
        payload = F.to_json(F.struct(*payloads.columns), {"ignoreNullFields": "false"})
        return payloads.select(
            *alias_columns(
                record_id=id_column, operation=F.lit(operation), payload=payload
            )
        )

    keyed = new.withColumns({KEY_FIELD: source_key(), REP_FIELD: F.col("owner_id")})
    creates = build_create_payloads(keyed, KEY_FIELD, REP_FIELD, rate="conversion_rate")
    recomputed_by_id = recomputed.withColumnRenamed("record_id", "Id")
    return (
        to_requests(creates, KEY_FIELD, CREATE)
        .union(to_requests(build_update_payloads(corrected), "Id", UPDATE))
        .union(
            to_requests(
                build_create_payloads(recomputed_by_id, "Id", rate="conversion_rate"),
                "Id",
                UPDATE,
            )
        )
    )


def delivery_log(spark: SparkSession, path: str) -> VersionedTable:
    """Open the log of all sent requests, with their timestamps and responses."""
    return VersionedTable(spark, path, _LOG_SCHEMA)


def send_requests(
    wanted: DataFrame,
    connect: Callable[[], CrmClient],
    log: VersionedTable,
    *,
    connections: int = 8,
    max_passes: int = 3,
    pause_seconds: float = 5.0,
) -> DataFrame:
    """Send the requests that have no final outcome in the log, and return each request's status.

    Tasks call the CRM in parallel. A failed task or interrupted run resends some requests, which
    is safe because creates are idempotent upserts on our external key. Requests with a transient
    error or no parseable response are retried with linear backoff. `wanted` is read on every pass.
    """
    send = partial(
        _send_batches, connect, to_arrow_schema(StructType.fromDDL(_LOG_SCHEMA))
    )
    is_retryable = (F.col("outcome") == UNREADABLE) | F.col("status_code").isin(
        *TRANSIENT_ERRORS
    )
    for attempt in range(max_passes):
        pending = (
            _with_delivery_status(wanted, log)
            .where(F.col("outcome").isNull() | is_retryable)
            .select(_REQUEST_COLUMNS)
        )
        n_waves = math.ceil(pending.count() / RECORDS_PER_WAVE)
        if not n_waves:
            break
        time.sleep(pause_seconds * attempt)
        with temporary_steps(wanted.sparkSession):
            with_wave = pending.withColumn(
                "wave", F.pmod(F.xxhash64("record_id"), F.lit(n_waves))
            )
            waves = materialize(with_wave, partition_by=["wave"])
            for wave in range(n_waves):
                partitioned = waves.where(F.col("wave") == wave).repartition(
                    connections, "record_id"
                )
                responses = partitioned.sortWithinPartitions("operation").mapInArrow(
                    send, _LOG_SCHEMA
                )
                log.append(responses, label=uuid.uuid4().hex)
    return _with_delivery_status(wanted, log).drop("payload")


def _with_delivery_status(wanted: DataFrame, log: VersionedTable) -> DataFrame:
    """Add each request's `n_attempts` and its latest `outcome` and `status_code`.

    These are null unless the request is the most recent one sent for its record.
    """
    last_attempt = F.max(F.struct("attempt_ts", "outcome", "status_code"))
    latest_first = Window.partitionBy("record_id").orderBy(F.desc("last"))
    sent = (
        with_outcome(log.read())
        .groupBy(_REQUEST_COLUMNS)
        .agg(*alias_columns(last=last_attempt, n_attempts=F.count("*")))
        .withColumn("is_latest", F.row_number().over(latest_first) == 1)
        .where("is_latest")
        .select(*_REQUEST_COLUMNS, "last.outcome", "last.status_code", "n_attempts")
    )
    return wanted.join(sent, _REQUEST_COLUMNS, "left")


def _send_batches(
    connect: Callable[[], CrmClient],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    client = connect()
    handlers = {CREATE: partial(client.upsert, KEY_FIELD), UPDATE: client.update}
    rows = (row for batch in batches for row in batch.to_pylist())
    for operation, group in groupby(rows, itemgetter("operation")):
        for chunk in batched(group, RECORDS_PER_CALL):
            try:
                responses = handlers[operation](
                    [json.loads(row["payload"]) for row in chunk]
                )
            except OSError:
                responses = [None] * len(chunk)
            now = datetime.now(UTC).replace(tzinfo=None)
            results = zip(chunk, responses, strict=True)
            log_rows = [
                {**row, "attempt_ts": now, "response": response}
                for row, response in results
            ]
            yield pa.RecordBatch.from_pylist(log_rows, schema)
