"""Exact, arbitrarily large sets of positive integers, stored as rows of bitmaps.

Each row covers one *bucket* of 32,768 consecutive integers. This lets sets be built with partial
aggregation, counted without decoding, and compared bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import ColumnLike, evaluate_once

_WORD_BYTES = 8
_WORD_BITS = 64
_WORDS_PER_BITMAP = 512


def bitmap_bucket(number: ColumnLike) -> Column:
    return F.bitmap_bucket_number(number).alias("bucket")


def bitmap_agg(number: ColumnLike, where: Column | None = None) -> Column:
    """Aggregate one bucket's numbers into a bitmap, optionally filtered by `where`."""
    position = F.bitmap_bit_position(number)
    return F.bitmap_construct_agg(
        position if where is None else F.when(where, position)
    )


def set_size(bitmap: ColumnLike) -> Column:
    """Aggregate a set's cardinality across its buckets."""
    return F.coalesce(F.sum(F.bitmap_count(bitmap)), F.lit(0))


def members(df: DataFrame, *bitmap_cols: str) -> DataFrame:
    """Return one row per `number` in any bitmap, replacing each bitmap with a membership flag."""
    return diff_bitmaps(df, [(name, None) for name in bitmap_cols])


def diff_bitmaps(df: DataFrame, pairs: Sequence[tuple[str, str | None]]) -> DataFrame:
    """Return one row per `number` on which any pair differs, with a membership flag per bitmap.

    `df` must have a `bucket` column. Null bitmaps are treated as empty. Only the words that differ
    are exploded into bits.
    """
    bitmap_cols = [name for pair in pairs for name in pair if name]
    other_cols = [name for name in df.columns if name not in ("bucket", *bitmap_cols)]

    def extract_word(bitmap: str) -> Column:
        hex_digits = F.hex(
            F.substring(bitmap, F.col("_word") * _WORD_BYTES + 1, _WORD_BYTES)
        )
        return F.coalesce(F.conv(hex_digits, 16, -10).cast("bigint"), F.lit(0))

    def is_bit_set(word: ColumnLike) -> Column:
        # Words are parsed as big-endian, but the first byte holds the lowest numbers.
        return F.getbit(word, F.col("_bit").bitwiseXOR(_WORD_BITS - 8)) == 1

    diff_masks = (
        F.col(left).bitwiseXOR(F.col(right)) if right else F.col(left)
        for left, right in pairs
    )
    first_number = (
        (F.col("bucket") - 1) * _WORDS_PER_BITMAP + F.col("_word")
    ) * _WORD_BITS + 1
    return (
        df.withColumn(
            "_word", F.explode(F.sequence(F.lit(0), F.lit(_WORDS_PER_BITMAP - 1)))
        )
        .select(
            *other_cols,
            evaluate_once(
                _first=first_number, **{n: extract_word(n) for n in bitmap_cols}
            ),
        )
        .withColumn(
            "_unlike", reduce(lambda acc, mask: acc.bitwiseOR(mask), diff_masks)
        )
        .filter(F.col("_unlike") != 0)
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))))
        .filter(is_bit_set("_unlike"))
        .withColumn("number", F.col("_first") + F.col("_bit"))
        .select(
            *other_cols,
            "number",
            *(is_bit_set(name).alias(name) for name in bitmap_cols),
        )
    )
