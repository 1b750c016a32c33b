"""Tables sorted by hash bucket for cheap lookups of a small number of keys.

Parquet stores min/max statistics for every page. When files are sorted by bucket, a filter on the
lookup keys' buckets skips nearly all pages without needing a partition directory per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.session import materialize

BUCKET_COLUMN = "_bucket"
_N_BUCKETS = 4_096


def hash_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(_N_BUCKETS)).cast("int")


def build_bucket_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate matching stored rows in the same bucket as any key in `rows`."""
    bucket_ids = rows.agg(F.collect_set(hash_bucket(key))).first()[0]
    return (
        F.expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids))})")
        if bucket_ids
        else F.lit(False)
    )


def sort_by_bucket(rows: DataFrame, bucket: Column) -> DataFrame:
    return rows.withColumn(BUCKET_COLUMN, bucket).sortWithinPartitions(BUCKET_COLUMN)


class BucketedLookup:
    """A table that is materialized once and then queried for a few keys at a time."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._stored = materialize(sort_by_bucket(rows, hash_bucket(key)))
        self._key = key

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `rows`."""
        candidates = self._stored.filter(build_bucket_filter(rows, self._key)).drop(
            BUCKET_COLUMN
        )
        return candidates.join(
            rows.select(self._key).distinct(), self._key, "left_semi"
        )
