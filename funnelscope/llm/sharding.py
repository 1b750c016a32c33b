"""Weighted rendezvous hashing over regions, racks and shards, using only Spark expressions.

Each key is routed down the tree. At each level, every child gets an exponentially distributed
score from the hash of the key and the child's name, with its weight as the rate, and the lowest
score wins. A child's score is independent of its siblings, so keys only move into or out of
subtrees whose weight changes.
See Weil et al., "CRUSH: Controlled, Scalable, Decentralized Placement of Replicated Data" (2006).
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import ColumnLike, as_column, record
from funnelscope.llm.common.literals import complex_literal
from funnelscope.llm.common.ranks import (
    PLACE,
    SLICE,
    apply_rank_offsets,
    with_partition_positions,
    range_partition,
    compute_rank_offsets,
)
from funnelscope.llm.common.rows import row_to_struct
from funnelscope.session import list_file_names

_LEVEL_SCHEMA = "array<array<struct<name string, weight double, number int>>>"


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of regions, racks and shards.

    The weight of a rack or region is the sum of its shards' weights, unless `pinned` overrides it
    for its path, `(region,)` or `(region, rack)`.
    """

    shards: tuple[Shard, ...]
    pinned: Mapping[tuple, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.shards or len({shard.number for shard in self.shards}) < len(
            self.shards
        ):
            raise ValueError("a tree needs shards, each with a number of its own")
        weights = [*(shard.weight for shard in self.shards), *self.pinned.values()]
        if not all(0 < weight < math.inf for weight in weights):
            raise ValueError("weights must be positive; leave a shard out to drain it")

    @classmethod
    def regular(
        cls, n_shards: int, per_rack: int = 2, racks_per_region: int = 2
    ) -> ShardTree:
        """Build a tree of equally weighted shards that fill racks and regions in order.

        If an extra shard starts a new region, keys move only to that shard. If it joins an existing
        region, keys also move to the other shards there; use `with_shard` to avoid that.
        """
        racks = (number // per_rack for number in range(n_shards))
        locations = (
            (f"region-{rack // racks_per_region}", f"rack-{rack}") for rack in racks
        )
        return cls(
            tuple(Shard(*location, number) for number, location in enumerate(locations))
        )

    def with_shard(self, shard: Shard) -> ShardTree:
        """Add a shard, pinning current rack and region weights so keys move only to that shard."""
        pinned_weights = {
            path: weight for path, weight in self._weights().items() if len(path) < 3
        }
        return replace(self, shards=(*self.shards, shard), pinned=pinned_weights)

    def shard_of(self, key: ColumnLike) -> Column:
        """Return the shard number for each key, hashed as a string. Null is a valid key."""
        key_hash = F.xxhash64(as_column(key).cast("string"))

        def score_child(child: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(child["name"], key_hash), 11) + 1
            ) / 2**53
            return record(
                wait=-F.log(uniform) / child["weight"], number=child["number"]
            )

        node = F.lit(0)
        for level in self._levels():
            children = complex_literal(level, _LEVEL_SCHEMA)
            node = F.array_min(F.transform(children[node], score_child))["number"]
        return node

    def _weights(self) -> dict[tuple, float]:
        totals = defaultdict(float)
        for shard in self.shards:
            for depth in (1, 2, 3):
                totals[shard[:depth]] += shard.weight
        return {path: self.pinned.get(path, weight) for path, weight in totals.items()}

    def _levels(self) -> list[list[list[dict]]]:
        """Return the children by level and parent, numbered by their index in the next level."""
        weights, parents, levels = self._weights(), [()], []
        for depth in (1, 2, 3):
            children = {parent: [] for parent in parents}
            parents = sorted(path for path in weights if len(path) == depth)
            for index, path in enumerate(parents):
                number = path[-1] if depth == 3 else index
                child = {
                    "name": json.dumps(path),
                    "weight": weights[path],
                    "number": number,
                }
                children[path[:-1]].append(child)
            levels.append(list(children.values()))
        return levels


def write_shards(docs: DataFrame, output_dir: str, tree: ShardTree) -> None:
    """Write rows, sharded by `doc_id`, to `rows/shard=N` in a new directory, with a slot `index`.

    Each shard consists of multiple Parquet files, written in parallel and range-partitioned by ID
    and text hash. Input columns are nested in the `row` struct, so they can have any name. Rows
    with the same ID, including null, go to the same shard and each get their own slot.
    """
    sharded = docs.select(row_to_struct(docs), tree.shard_of("doc_id").alias("shard"))
    sort_cols = "shard", "row.doc_id", F.xxhash64("row.text")
    partitioned = with_partition_positions(
        range_partition(sharded, *sort_cols), *sort_cols
    )
    partitioned.write.partitionBy("shard").parquet(
        f"{output_dir}/rows", compression="zstd"
    )
    spark = docs.sparkSession
    if not any(
        name.startswith("shard=")
        for name in list_file_names(spark, f"{output_dir}/rows")
    ):
        partitioned.limit(0).write.mode("append").parquet(f"{output_dir}/rows")
    positions = spark.read.parquet(f"{output_dir}/rows").select("shard", SLICE, PLACE)
    compute_rank_offsets(positions, ["shard"]).write.parquet(f"{output_dir}/index")


def read_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each `row` with its `shard` and `slot`. Slots are consecutive from 0 in each shard."""
    rows, index = (
        spark.read.parquet(f"{input_dir}/{name}") for name in ("rows", "index")
    )
    return apply_rank_offsets(rows, index, ["shard"], "slot").select(
        "shard", "slot", "row"
    )
