"""Stages of the corpus pipeline. Each takes the documents output by the previous stage.

Every stage returns no rows for empty input. The three filter stages pass rows through unchanged,
including extra columns of any name. Very long texts are processed whole; see each operator for its
memory cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm.common.rows import read_table
from funnelscope.llm.common.tokens import load_word_vocabulary
from funnelscope.llm.decontamination import drop_contaminated
from funnelscope.llm.language import filter_by_language_score, train_language_model
from funnelscope.llm.near_duplicates import drop_near_duplicates
from funnelscope.llm.packing import pack, tokenize_and_split


def filter_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep documents written in one of the languages that the corpus is labelled with.

    Texts that are null, empty or have no letters are dropped. Rows with a null `lang` are scored
    like any other, duplicate rows are kept or dropped together, and a tie between languages does
    not drop a row. If no text has a label, all rows are kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates.

    The document with the smallest ID is kept, with nulls ordered last. If rows are identical or tie
    on that ID, exactly one is kept. Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents contaminated by the `benchmark` table in `source`.

    Null and empty texts are kept. Each row is evaluated on its own text, so duplicate rows are kept
    or dropped together. The threshold is inclusive: a text with exactly 5% of its words in
    benchmark passages is dropped.
    """
    return drop_contaminated(docs, read_table(spark, source, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in packed training sequences.

    A null or empty text yields one chunk holding only the end token, and a long text is split into
    full chunks plus a remainder. Duplicate rows are packed separately, chunks of equal length are
    placed in arbitrary order, and extra columns are dropped. Use `packing.assemble_sequences` to
    get one row per sequence.
    """
    chunks = tokenize_and_split(docs, load_word_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack(chunks).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )
