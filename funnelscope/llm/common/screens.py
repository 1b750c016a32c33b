"""Prefilter corpus rows against a table of join keys, without a corpus shuffle or Python UDFs.

The keys are inserted into a split-block Bloom filter: each key hashes to one block and sets one bit
in each of its 64-bit lanes. The blocks form a regular table that is broadcast-joined to the rows.
See Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.session import materialize

_LANE_COLUMNS = tuple(f"_lane_{lane_index}" for lane_index in range(8))
_KEYS_PER_BLOCK = 32
_MAX_BLOCKS = 1 << 19

# Above this many keys, even the largest filter has a false positive rate of about one third.
MAX_KEYS = 4 * _KEYS_PER_BLOCK * _MAX_BLOCKS


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on `key` in the materialized `keys_df`.

    The filter's bits are capped at 32 MB regardless of the number of keys.
    """
    n_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    block_id = F.pmod(F.xxhash64(F.lit(1), key), F.lit(n_blocks))
    lane_masks = {
        lane: _bit(key, lane_index) for lane_index, lane in enumerate(_LANE_COLUMNS)
    }
    lane_aggs = (F.bit_or(mask).alias(lane) for lane, mask in lane_masks.items())
    blocks_df = materialize(keys_df.groupBy(block_id.alias("_block")).agg(*lane_aggs))

    joined_df = rows.withColumn("_block", block_id).join(
        F.broadcast(blocks_df), "_block", "left"
    )
    all_bits_set = reduce(
        and_, (F.col(lane).bitwiseAND(mask) != 0 for lane, mask in lane_masks.items())
    )
    may_match = all_bits_set.eqNullSafe(True)
    return tuple(
        joined_df.filter(condition).select(rows.columns)
        for condition in (may_match, ~may_match)
    )


def _bit(key: str, lane_index: int) -> Column:
    bit_index = (
        F.shiftrightunsigned(F.xxhash64(key), 6 * lane_index).bitwiseAND(63).cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
