"""Builders for small test warehouses. All ids and names in the tests are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from funnelscope import STANDARD_FUNNEL
from funnelscope.sources.schemas import SCHEMAS

TABLES = [name for name in SCHEMAS if name != "clean_csv"]
NOISE_VALUES = ["Rep A", "Rep B"]

PROSPECT = "Prospect"
QUALIFIED = "Qualified"
BUYING = "Buying Process id."
SHORT_LIST, CHOSEN = "Short List", "Chosen Vendor"
NEGOTIATION = "Negotiation/Review"
PO = "PO In Progress"
WON = "Closed Won"
DEFERRED = "Closed Deferred"
LOST = "Closed Lost"

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_event_seq_counter = count(1)


def edit(
    deal_id, timestamp, old_value, new_value, field="StageName", loaded=None
) -> dict:
    """Build an edit log row with a monotonically increasing `event_seq`."""
    edit_ts = datetime.fromisoformat(str(timestamp))
    return {
        "event_seq": next(_event_seq_counter),
        "opportunity_id": deal_id,
        "edit_ts": edit_ts,
        "field_event": field,
        "old_value": old_value,
        "new_value": new_value,
        "loaded_ts": datetime.fromisoformat(str(loaded)) if loaded else edit_ts,
    }


def make_deal(deal_id, **overrides) -> dict:
    """Build a deal row, defaulting to a new business deal owned by `u1`."""
    created_ts = datetime(2015, 1, 1)
    defaults = {
        "owner_id": "u1",
        "deal_type": "New Business",
        "current_stage": PROSPECT,
    }
    timestamps = {"created_ts": created_ts, "last_modified_ts": created_ts}
    return {"opportunity_id": deal_id, **defaults, **timestamps, **overrides}


def make_rate_record(record_id, rate, **overrides) -> dict:
    """Build a published rate record, defaulting to the latest Qualified rate for owner `u1`."""
    defaults = {
        "to_date": date(2016, 9, 1),
        "report_date": date(2016, 9, 1),
        "from_stage": QUALIFIED,
    }
    return {
        "record_id": record_id,
        "owner_id": "u1",
        "conversion_rate": rate,
        **defaults,
        **overrides,
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.rename(path)


def append_rows(source: str, table: str, rows: list[dict]) -> None:
    """Append rows to a warehouse table as a new Parquet part file."""
    table_dir = Path(source) / f"{table}.parquet"
    write_rows(
        table_dir / f"part-{len(list(table_dir.glob('*'))):04d}.parquet", table, rows
    )


def read_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def write_warehouse(warehouse_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables, use defaults for the rest, and return the warehouse path.

    Config tables default to the standard values. A non-empty edit log gets one owner and one deal
    per opportunity id by default. All other tables default to empty.
    """
    stages = [
        (s.name, s.ordinal, s.status, s.probability, s.label, s.former_name or s.name)
        for s in STANDARD_FUNNEL.stages
    ]
    deal_ids = sorted(
        {row["opportunity_id"] for row in tables.get("field_history", [])}
    )
    defaults = {
        "funnel_stages": [
            dict(zip(SCHEMAS["funnel_stages"], row, strict=True)) for row in stages
        ],
        "noise_values": [{"noise_value": name} for name in NOISE_VALUES],
        "opportunities": [make_deal(deal_id) for deal_id in deal_ids],
        "owners": [{"owner_id": "u1", "owner_name": "Owner One"}] if deal_ids else [],
    }
    for table in TABLES:
        append_rows(
            str(warehouse_dir), table, tables.get(table, defaults.get(table, []))
        )
    return str(warehouse_dir)
