"""The reporting warehouse: a directory with one Parquet table, `<name>.parquet`, per input."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import cached_property, reduce, wraps

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from funnelscope.functions.dates import timestamp_literal
from funnelscope.funnel import Funnel, Stage
from funnelscope.operators.extract import filter_by_deal_type, tracked_edits, join_deals
from funnelscope.operators.periods import RateWindow
from funnelscope.session import list_file_names, path_exists
from funnelscope.sinks.tables import read_current_rows
from funnelscope.sources.layout import WarehouseLayout, DealSubset
from funnelscope.sources.schemas import SchemaError, conform_to_schema, get_ddl

Transform = Callable[[DataFrame], DataFrame]
View = Callable[..., DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def deal_by_deal(view: View) -> View:
    """Run a view on each deal subset in `Warehouse.shares` and union the results.

    Each output row must depend only on a single deal and its edits. In a bucketed warehouse,
    joins, aggregations and windows keyed by deal then run within the buckets, and only hot deals
    are split across tasks.
    """

    @wraps(view)
    def wrapper(warehouse: Warehouse, *args: object, **kwargs: object) -> DataFrame:
        results = (view(subset, *args, **kwargs) for subset in warehouse.shares)
        return reduce(DataFrame.unionByName, results)

    return wrapper


class Warehouse:
    """Lazy access to the input tables, each validated against its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        is_log = name == "field_history"
        return conform_to_schema(
            self._log if is_log else self.spark.read.parquet(self._path(name)), name
        )

    def history_in(self, window: RateWindow) -> DataFrame:
        """Return the edits in a window, pruning the scan if the log is bucketed or partitioned."""
        return _filter_to_window(self._log, window)

    def history_before(self, day: date) -> DataFrame:
        """Return the edits before `day`, with the same pruning as `history_in`."""
        pruned = _prune_by_date_range(self._log, None, day - timedelta(days=1))
        return pruned.filter(F.col("edit_ts") < timestamp_literal(day))

    def history_sample(self, transform: Transform = _identity) -> DataFrame | None:
        """Apply a row-wise transform to the log's stored sample. Return None if there is none."""
        return transform(self.layout.sample()) if self.layout else None

    @deal_by_deal
    def edits_with_deals(
        self,
        window: RateWindow | None = None,
        edits: Transform = _identity,
        deals: Transform = _identity,
        how: str = "inner",
    ) -> DataFrame:
        """Join the edit log, optionally limited to a window, to the deals.

        `edits` and `deals` filter or project each side before the join. In a bucketed warehouse,
        regular deals use a bucketed join with no shuffle. All other edits use a salted join.
        """
        selected_edits = edits(_filter_to_window(self._log, window))
        return join_deals(selected_edits, deals(self.deals), how, self.history_sample())

    def edits_in(self, window: RateWindow, fields: Sequence[str]) -> DataFrame:
        """Return the edits to the given fields within a window."""
        return tracked_edits(self.history_in(window), fields)

    def deals_of(self, deal_type: str) -> DataFrame:
        """Return the deals of one type, with at least their ID, owner and type columns."""
        return filter_by_deal_type(self.deals, deal_type)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream, first validating the schema of any existing files."""
        file_names = list_file_names(self.spark, self._path(name))
        if any(not file_name.startswith(("_", ".")) for file_name in file_names):
            self.table(name)
        # A glob pattern matches both a directory of incremental loads and a single file.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        reader = create_file_stream_reader(self.spark, get_ddl(name), files_per_batch)
        return reader.parquet(pattern, recursiveFileLookup=True)

    @cached_property
    def layout(self) -> WarehouseLayout | None:
        return WarehouseLayout.of(self.spark, self.folder)

    @cached_property
    def shares(self) -> list[Warehouse]:
        """One warehouse per disjoint subset of deals, or just this one if it is unbucketed."""
        if not self.layout:
            return [self]
        return [
            _SubsetWarehouse(self, subset) for subset in self.layout.shares(self.deals)
        ]

    @cached_property
    def history(self) -> DataFrame:
        return self.table("field_history")

    @cached_property
    def deals(self) -> DataFrame:
        return self.table("opportunities")

    @cached_property
    def owners(self) -> DataFrame:
        return self.table("owners")

    @cached_property
    def funnel(self) -> Funnel:
        return Funnel(tuple(Stage(*row) for row in self._settings("funnel_stages")))

    @cached_property
    def noise_values(self) -> list[str]:
        """Staff names that appear in place of a stage value."""
        return sorted(row[0] for row in self._settings("noise_values"))

    @cached_property
    def _log(self) -> DataFrame:
        """The raw edit log, read from a bucketed layout, a versioned table or plain Parquet."""
        path = self._path("field_history")
        if self.layout:
            return self.layout.edits()
        if path_exists(self.spark, f"{path}/_commits"):
            return read_current_rows(self.spark, path)
        return self.spark.read.parquet(path)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _settings(self, name: str) -> list[Row]:
        """Collect a manually maintained config table, whose size is independent of data volume."""
        rows = self.spark.read.schema(get_ddl(name)).parquet(self._path(name)).collect()
        if any(value is None for row in rows for value in row):
            raise SchemaError(
                f"{name} lacks a column or a value; it needs {get_ddl(name)}"
            )
        return rows


class _SubsetWarehouse(Warehouse):
    """A warehouse restricted to the deals and edits of one `DealSubset`."""

    def __init__(self, whole: Warehouse, share: DealSubset) -> None:
        super().__init__(whole.spark, whole.folder)
        self._whole, self._share = whole, share
        self._log, self.layout = share.edits, None

    def table(self, name: str) -> DataFrame:
        return self._share.deals if name == "opportunities" else super().table(name)

    def history_sample(self, transform: Transform = _identity) -> DataFrame:
        return transform(self._share.sample)

    @property
    def funnel(self) -> Funnel:
        return self._whole.funnel

    @property
    def noise_values(self) -> list[str]:
        return self._whole.noise_values


def _filter_to_window(log: DataFrame, window: RateWindow | None) -> DataFrame:
    if window is None:
        return conform_to_schema(log, "field_history")
    return _prune_by_date_range(log, window.start, window.end.date()).filter(
        window.holds("edit_ts")
    )


def _prune_by_date_range(
    log: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Prune the partitions and row groups that fall outside an inclusive date range.

    Spark does not skip row groups on `timestamp_ntz` columns, so pruning requires an `edit_month`
    or `edit_date` column.
    """
    for name, lower_bound in (
        ("edit_month", start_date and start_date.replace(day=1)),
        ("edit_date", start_date),
    ):
        if (name, "date") in log.dtypes:
            in_range = (
                log[name].between(lower_bound, end_date)
                if start_date
                else log[name] <= end_date
            )
            log = log.filter(in_range | log[name].isNull())
    return conform_to_schema(log, "field_history")


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that also picks up copied files with old modification times."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
