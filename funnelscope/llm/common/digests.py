"""SHA-256 digests of lists that are too large to collect into a single row."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.common.ranks import (
    PLACE,
    with_partition_positions,
    range_partition,
)
from funnelscope.session import materialize

_VALUES_PER_BLOCK = 4_096


def hash_sorted_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the `sha256` of each binary `key`'s non-null values, sorted ascending and comma-joined.

    Sorting and concatenation are distributed, in blocks. Hashing is sequential, so all blocks of a
    key are streamed through one task, which holds only one batch in memory at a time.
    """
    non_null_df = df.select(key, value).dropna(subset=value)
    numbered_df = materialize(
        with_partition_positions(range_partition(non_null_df, key, value), key, value)
    )
    joined_values = F.array_join(
        F.sort_array(F.collect_list(value)).cast("array<string>"), ","
    )
    block = F.expr(f"{PLACE} div {_VALUES_PER_BLOCK:d}").alias("block")
    blocks_df = numbered_df.groupBy(key, block).agg(
        joined_values.cast("binary").alias("listed")
    )

    def hash_group(
        group_key: bytes, parts: Iterator[tuple[bytes, bytes]]
    ) -> dict[str, object]:
        hasher = sha256(next(parts)[1])
        for _, part in parts:
            hasher.update(b"," + part)
        return {key: group_key, "sha256": hasher.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            (batch[key].to_pylist(), batch["listed"].to_pylist()) for batch in batches
        )
        parts = chain.from_iterable(
            zip(*column_pair, strict=True) for column_pair in columns
        )
        digests = (hash_group(*group) for group in groupby(parts, itemgetter(0)))
        return (
            pa.RecordBatch.from_pylist(chunk)
            for chunk in batched(digests, _VALUES_PER_BLOCK)
        )

    sorted_df = blocks_df.repartition(key).sortWithinPartitions(key, "block")
    return sorted_df.mapInArrow(hash_partition, f"{key} binary, sha256 string")
