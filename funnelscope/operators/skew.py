"""Skew handling: distribute hot keys across tasks.

One deal caught in an integration loop can account for a third of the edit log. Aggregations
tolerate this through map-side partial aggregation; joins and windows do not. Both detect hot keys
from a random sample whose size depends only on the number of shuffle partitions. The sample
affects only how rows are partitioned, never which rows are processed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.operators.estimates import input_bytes, is_broadcastable
from funnelscope.operators.sizing import fits_in_one_task
from funnelscope.session import materialize

SAMPLES_PER_SLICE = 16
_SLICES_PER_PARTITION = 16
_MAX_SLICES = 32_768
_HOT_KEY_MIN_SLICES = 4
_CONSERVATIVE_ROW_BYTES = 256
_SEED = 7
_SALT_COLUMN = "_salt"


def probe(rows: DataFrame) -> DataFrame:
    """Draw a bounded random sample with `SAMPLES_PER_SLICE` rows per slice (a fraction of a task)."""
    shuffled = (
        _oversample(rows).withColumn("_draw", F.rand(_SEED << 32)).orderBy("_draw")
    )
    return shuffled.limit(max_sample_size(rows)).drop("_draw")


def max_sample_size(rows: DataFrame) -> int:
    """Return the maximum number of sampled rows for the DataFrame's session."""
    return SAMPLES_PER_SLICE * _get_slice_count(rows)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table with few rows per key, salting the hot keys.

    A lookup under the session's broadcast threshold is left for Spark to broadcast. Otherwise hot
    keys are detected in the first of `join_keys`, and only their lookup rows are replicated.
    `spread_by` names a fact column that varies within a key. Passing a precomputed `sample` of the
    facts avoids the sampling pass.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot be {how!r}: it would repeat unmatched lookup rows"
        )
    salt_tiers = (
        {} if is_broadcastable(lookup) else find_hot_keys(facts, join_keys[0], sample)
    )
    if not salt_tiers:
        return facts.join(lookup, list(join_keys), how)
    salted_facts, salted_lookup = _add_salt(
        facts, lookup, join_keys[0], salt_tiers, spread_by
    )
    return salted_facts.join(salted_lookup, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def bloom_semi_join(
    facts: DataFrame,
    wanted: DataFrame,
    key: str,
    *,
    spread_by: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return the facts whose key is in `wanted`, optimized for when most facts do not match.

    If the keys are too large to broadcast, Spark's runtime Bloom filter drops most unmatched facts
    before the salted shuffle. Spark builds that filter only from a filtered scan, so the salted
    keys are materialized first. The filter applies only if the sizes are within the session's
    `spark.sql.optimizer.runtime.bloomFilter` settings; the result is the same either way.
    """
    keys = materialize(wanted.select(key).distinct())
    if is_broadcastable(keys):
        return facts.join(keys, key, "left_semi")
    salted_facts, salted_keys = _add_salt(
        facts, keys, key, find_hot_keys(facts, key, sample), spread_by
    )
    filtered_scan = materialize(salted_keys).filter(F.col(_SALT_COLUMN) >= 0)
    return salted_facts.join(filtered_scan, [key, _SALT_COLUMN], "left_semi").drop(
        _SALT_COLUMN
    )


def deduplicate_hot_keys(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Deduplicate rows with a hot key and keep all others. `n_rows` is the estimated row count.

    `repartition` does no map-side aggregation, so a heavily duplicated row would otherwise
    overload one task.
    """
    salt_tiers = {} if fits_in_one_task(n_rows) else find_hot_keys(rows, key)
    hot_keys = [value for values in salt_tiers.values() for value in values]
    if not hot_keys:
        return rows
    is_hot = F.col(key).isin(hot_keys).eqNullSafe(True)
    return rows.filter(~is_hot).unionByName(rows.filter(is_hot).distinct())


def _add_salt(
    facts: DataFrame,
    lookup: DataFrame,
    name: str,
    salt_tiers: dict[int, list],
    spread_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each fact, and replicate each lookup row for every salt of its key."""
    key, n_salts = F.col(name), F.lit(1)
    for salt_count, values in salt_tiers.items():
        in_tier = (
            key.isin(values) | key.isNull() if None in values else key.isin(values)
        )
        n_salts = F.when(in_tier, salt_count).otherwise(n_salts)
    # The partition id also distributes exact duplicates and, unlike rand(), is stable across retries.
    salt = F.pmod(F.hash(spread_by).cast("bigint") + F.spark_partition_id(), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return facts.withColumn(_SALT_COLUMN, salt), lookup.withColumn(
        _SALT_COLUMN, all_salts
    )


def find_hot_keys(
    rows: DataFrame, key: str, sample: DataFrame | None = None
) -> dict[int, list]:
    """Return the keys that span several slices, grouped by the number of salts they need.

    A key's salt count is its slice count rounded up to a power of two. This keeps the number of
    tiers small and the total salt count at no more than twice the number of slices.
    """
    key_rollup = (_oversample(rows.select(key)) if sample is None else sample).rollup(
        key
    )
    key_counts = key_rollup.agg(
        F.count("*").alias("n"), F.grouping(key).alias("is_total")
    )
    candidates = key_counts.filter(
        F.col("n") >= _HOT_KEY_MIN_SLICES * SAMPLES_PER_SLICE
    )
    n_slices = _get_slice_count(rows)
    salt_tiers = defaultdict(list)
    top_counts = candidates.orderBy(F.desc("is_total"), F.desc("n")).take(
        n_slices // _HOT_KEY_MIN_SLICES + 1
    )
    for value, count, _ in top_counts[1:]:
        n_key_slices = count / max(top_counts[0].n / n_slices, SAMPLES_PER_SLICE)
        if n_key_slices >= _HOT_KEY_MIN_SLICES:
            salt_tiers[2 ** math.ceil(math.log2(n_key_slices))].append(value)
    return salt_tiers


def _get_slice_count(rows: DataFrame) -> int:
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(_SLICES_PER_PARTITION * n_partitions, _MAX_SLICES)


def _oversample(rows: DataFrame) -> DataFrame:
    """Sample enough rows for all slices, deriving the fraction from the input file size.

    This takes a single pass. Only DataFrames that are not backed by files need a count first.
    """
    n_bytes = input_bytes(rows)
    n_rows = rows.count() if n_bytes is None else n_bytes // _CONSERVATIVE_ROW_BYTES
    return rows.sample(min(1.0, max_sample_size(rows) / max(n_rows, 1)), _SEED)
