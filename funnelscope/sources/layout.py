"""Read a warehouse that `organize_warehouse` has bucketed for large jobs.

The edit log is a directory of partitions, each sorted by the `edit_date` column:

- `part=ordinary` holds most deals, in the same hash buckets as the deal table;
- `part=flooded` holds the hot deals that would skew a bucket, spread over many files;
- any other partition is an incremental load.

Each load also stores a sample of its high-volume deals, so jobs that sort can skip their sampling
pass. Per-deal work runs on two disjoint subsets, the bucketed deals and the hot deals. The
bucketed subset needs no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from funnelscope.functions.columns import is_in
from funnelscope.operators.skew import find_hot_keys, probe, max_sample_size
from funnelscope.session import list_file_names, resolve_hadoop_path, path_exists
from funnelscope.sources.schemas import conform_to_schema, get_ddl

ORDINARY = "part=ordinary"
FLOODED = "part=flooded"
DELIVERY = "part=delivery"
BUCKET_COUNT = "_layout/buckets"
FLOODED_DEALS = "_layout/flooded"
SAMPLE = "_layout/sample"
FILE_ID_COLUMNS = ("_metadata.file_name", "_metadata.file_size")

_DATED_LOG_SCHEMA = f"{get_ddl('field_history')}, edit_date date"
_BUCKET_FILE_PATTERN = re.compile(r"_\d{5,}\.c\d+[^/]*\Z")


class DealSubset(NamedTuple):
    """A subset of deals, with all of their edits and a sample of those edits."""

    deals: DataFrame
    edits: DataFrame
    sample: DataFrame


def find_hot_deals(edits: DataFrame, sample: DataFrame | None = None) -> list[str]:
    """Return the IDs of deals with too many edits for one task, bounded by the sample size."""
    tiers = find_hot_keys(edits, "opportunity_id", sample)
    return sorted(deal_id for tier in tiers.values() for deal_id in tier)


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet directory bucketed by deal ID and registered as a table in the session catalog."""

    spark: SparkSession
    path: str
    schema: str
    n_buckets: int
    order: str

    def write(self, rows: DataFrame, **options: int) -> None:
        """Write one file per bucket, which Spark requires in order to rely on the sort order."""
        repartitioned = rows.repartition(self.n_buckets, "opportunity_id")
        repartitioned.write.insertInto(self._registered(**options))

    def read(self) -> DataFrame:
        table_name = self._registered()
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def _registered(self, **options: int) -> str:
        """Return the table name, registering it on first use since the catalog may not persist."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        uri = fs.makeQualified(hadoop_path).toString()
        table_name = (
            f"funnelscope_{sha256(uri.encode()).hexdigest()[:16]}_{self.n_buckets}"
        )
        escaped_uri = re.sub(r"['\\]", r"\\\g<0>", uri)
        options_sql = "".join(
            f", '{key}' = {value:d}" for key, value in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}) USING parquet "
            f"OPTIONS (path = '{escaped_uri}'{options_sql}) "
            f"CLUSTERED BY (opportunity_id) SORTED BY ({self.order}) "
            f"INTO {self.n_buckets:d} BUCKETS"
        )
        return table_name


@dataclass(frozen=True)
class WarehouseLayout:
    """The bucketed tables and statistics of a warehouse written by `organize_warehouse`."""

    spark: SparkSession
    folder: str
    n_buckets: int

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> WarehouseLayout | None:
        """Load the layout, or return None if unbucketed. Raise if bucketing was interrupted."""
        log_path = f"{folder}/field_history.parquet"
        if not path_exists(spark, f"{log_path}/{FLOODED}"):
            return None
        if not (bucket_counts := list_file_names(spark, f"{log_path}/{BUCKET_COUNT}")):
            raise FileNotFoundError(
                f"{folder} was not organized to the end, and may lack edits"
            )
        return cls(spark, folder, int(bucket_counts[-1]))

    @property
    def log_folder(self) -> str:
        return f"{self.folder}/field_history.parquet"

    @property
    def ordinary_edits(self) -> BucketedTable:
        path = f"{self.log_folder}/{ORDINARY}"
        return BucketedTable(
            self.spark, path, _DATED_LOG_SCHEMA, self.n_buckets, "edit_date"
        )

    @property
    def deal_table(self) -> BucketedTable:
        path = f"{self.folder}/opportunities.parquet"
        schema = get_ddl("opportunities")
        return BucketedTable(self.spark, path, schema, self.n_buckets, "opportunity_id")

    def edits(self, *partitions: str) -> DataFrame:
        """Read the given log partitions (default: all). `edit_date` is null if a file lacks it."""
        paths = [f"{self.log_folder}/{partition}" for partition in partitions] or [
            self.log_folder
        ]
        return self.spark.read.schema(_DATED_LOG_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def shares(self, unbucketed_deals: DataFrame) -> list[DealSubset]:
        """Return the bucketed subset of deals, followed by the hot subset if there is one.

        Incrementally loaded edits are routed to their deal's subset, and are the only edits
        shuffled into the buckets. A deal that they make hot moves to the hot subset, along with
        its earlier edits.
        """
        deals = self.deals(unbucketed_deals)
        sample = self.sample()
        bucketed_edits = self.ordinary_edits.read()
        hot_edits = self.edits(FLOODED)
        hot_deal_rows = self.spark.read.parquet(
            f"{self.log_folder}/{FLOODED_DEALS}"
        ).collect()
        hot_ids = [row.opportunity_id for row in hot_deal_rows]
        if incremental_loads := self._deliveries():
            new_edits = self.edits(*incremental_loads)
            new_hot_ids = sorted(set(find_hot_deals(new_edits, sample)) - set(hot_ids))
            hot_ids += new_hot_ids
            moved_edits, remaining_edits = _split_by_deal_ids(
                bucketed_edits, new_hot_ids
            )
            new_hot_edits, new_regular_edits = _split_by_deal_ids(new_edits, hot_ids)
            hot_edits = hot_edits.union(moved_edits).union(new_hot_edits)
            # Union order matters: with the catalog's qualified columns first, Spark may not detect
            # that both sides have the same partitioning.
            bucketed_edits = new_regular_edits.repartition(
                self.n_buckets, "opportunity_id"
            ).union(remaining_edits)

        hot_deals, regular_deals = _split_by_deal_ids(deals, hot_ids)
        bucketed_subset = DealSubset(regular_deals, bucketed_edits, sample.limit(0))
        hot_subset = DealSubset(
            hot_deals, hot_edits, _split_by_deal_ids(sample, hot_ids)[0]
        )
        return [bucketed_subset, hot_subset] if hot_ids else [bucketed_subset]

    def deals(self, unbucketed_deals: DataFrame) -> DataFrame:
        """Return the bucketed deal table, or `unbucketed_deals` if it changed after bucketing."""
        bucket_counts = list_file_names(
            self.spark, f"{self.deal_table.path}/{BUCKET_COUNT}"
        )
        is_bucketed = all(
            map(_BUCKET_FILE_PATTERN.search, unbucketed_deals.inputFiles())
        )
        return (
            self.deal_table.read()
            if is_bucketed and bucket_counts == [str(self.n_buckets)]
            else unbucketed_deals
        )

    def sample(self) -> DataFrame:
        """Return the stored sample of high-volume deals' edits.

        Rows from deleted or modified files are dropped, so every row exists in the log even if the
        sample is stale. Per-load samples merge into one of bounded size, because `priority` is a
        random value scaled by the load's sampling rate. Files copied directly into the directory
        have no stored sample, so only those are sampled at read time.
        """
        reader = self.spark.read.option("recursiveFileLookup", True)
        stored_sample = reader.parquet(f"{self.log_folder}/{SAMPLE}")
        current_files = (
            reader.format("binaryFile").load(self.log_folder).select(*FILE_ID_COLUMNS)
        )
        valid_sample = stored_sample.join(
            current_files, current_files.columns, "left_semi"
        )
        merged = conform_to_schema(
            valid_sample.orderBy("priority").limit(max_sample_size(valid_sample)),
            "field_history",
        )
        if unsampled := [
            name for name in self._deliveries() if not name.startswith(DELIVERY)
        ]:
            return merged.union(
                probe(conform_to_schema(self.edits(*unsampled), "field_history"))
            )
        return merged

    def _deliveries(self) -> list[str]:
        names = list_file_names(self.spark, self.log_folder)
        return [
            name
            for name in names
            if name not in (ORDINARY, FLOODED) and name[0] not in "_."
        ]


def _split_by_deal_ids(
    rows: DataFrame, deal_ids: list[str]
) -> tuple[DataFrame, DataFrame]:
    is_match = is_in("opportunity_id", deal_ids)
    return rows.filter(is_match), rows.filter(~is_match)
