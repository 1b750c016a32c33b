"""Queries that run each operator on a full source table and summarize its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.llm import (
    decontamination,
    language,
    licenses,
    packing,
    sharding,
    token_files,
    warc,
)
from funnelscope.llm.common.digests import hash_sorted_values
from funnelscope.llm.common.rows import select_id_and_text, read_table
from funnelscope.llm.common.tokens import Vocabulary, load_word_vocabulary
from funnelscope.llm.embedding_dedup import cluster_embeddings
from funnelscope.llm.line_dedup import drop_repeated_lines
from funnelscope.llm.near_duplicates import cluster_duplicates
from funnelscope.llm.prefix_trie import build_prefix_trie
from funnelscope.llm.token_alignment import TokenAlignment
from funnelscope.llm.tokenizer_pair import TokenizerPair, load_tokenizer_pair
from funnelscope.session import resolve_output_dir

# DuckDB equivalent of `documents_without_repeated_lines`. Expects a view named `documents`.
WITHOUT_REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(own) AS line, generate_subscripts(own, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS own FROM documents)
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(doc_id = keeper, true)), ''
    )) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key) GROUP BY doc_id
"""


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's match count at cosine 0.9, its connected component and a keep flag."""
    return cluster_embeddings(read_table(spark, source, "embeddings"))


def packed_documents(
    spark: SparkSession, source: str, *, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Return each document chunk with its token ID checksum and position in a packed sequence."""
    docs = read_table(spark, source, "documents")
    chunks = packing.tokenize_and_split(docs, vocabulary or load_word_vocabulary())
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the pages to `warc`, read them back and return each record's metadata.

    Raises if a record cannot be read back. The corrupt ranges are written to `warc_gaps`.
    """
    output_dir = resolve_output_dir(spark, target)
    files = warc.write_warc(read_table(spark, source, "pages"), f"{output_dir}/warc")
    records, gaps = warc.split_records_and_gaps(
        warc.scan_warc(spark, f"{output_dir}/warc", inline_bytes=0)
    )
    gaps.write.parquet(f"{output_dir}/warc_gaps")
    warc.validate_record_count(files, records)
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sharded_documents(
    spark: SparkSession, source: str, target: str | None = None, *, n_shards: int = 8
) -> DataFrame:
    """Write the documents to `shards` and return each one's shard and slot.

    `grown_shard` is the shard the document would be assigned to if one more shard were added.
    """
    output_dir = f"{resolve_output_dir(spark, target)}/shards"
    tree = sharding.ShardTree.regular(n_shards)
    expanded_tree = tree.with_shard(sharding.ShardTree.regular(n_shards + 1).shards[-1])
    sharding.write_shards(read_table(spark, source, "documents"), output_dir, tree)
    text_bytes = F.coalesce("row.text", F.lit("")).cast("binary")
    return sharding.read_shards(spark, output_dir).select(
        "row.doc_id",
        *alias_columns(
            size=F.length(text_bytes).cast("long") + 1,
            text_crc32=F.crc32(text_bytes),
            law=F.lit("key"),
        ),
        *alias_columns(
            shard="shard", slot="slot", grown_shard=expanded_tree.shard_of("row.doc_id")
        ),
    )


def tokenized_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Write token IDs to `tokens`, then read back each document's position and checksum."""
    output_dir = f"{resolve_output_dir(spark, target)}/tokens"
    docs = read_table(spark, source, "documents")
    token_files.write_token_files(
        docs, output_dir, vocabulary or load_word_vocabulary()
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the license phrases and notices in each document."""
    matches = licenses.find_licenses(read_table(spark, source, "documents"))
    return licenses.summarize_licenses(matches)


def document_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and a keep flag."""
    return cluster_duplicates(read_table(spark, source, "documents"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark passages, and from which items."""
    docs, items = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_cols = alias_columns(
        n_items=F.size("item_ids").cast("long"), items_sha256=F.sha2(item_ids_csv, 256)
    )
    report = decontamination.build_contamination_report(docs, items)
    return report.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding one fifth of the documents out of training."""
    docs = read_table(spark, source, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = language.train_language_model(docs.filter(fold != 0))
    predictions = language.identify_languages(select_id_and_text(docs), model)
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's total and dropped boilerplate lines, and hash the remaining text."""
    cleaned_docs = drop_repeated_lines(
        select_id_and_text(read_table(spark, source, "documents"))
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned_docs.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def aligned_documents(
    spark: SparkSession, source: str, *, tokenizers: TokenizerPair | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency."""
    docs = read_table(spark, source, "documents")
    alignment = TokenAlignment(docs, tokenizers or load_tokenizer_pair())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    groups = alignment.groups().withColumn("groups_sha256", digest)
    return groups.join(alignment.scores(alignment.pair_counts()), "row").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the IDs of the conversations ending there."""
    nodes, ends = build_prefix_trie(turns, conversations)
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.join(
        hash_sorted_values(ends, "node", "conv_id"), "node", "left"
    ).select(
        *("conv_id", "depth", "parent_conv_id", "n_convs"),
        *("n_children", "n_leaves", "saved_tokens", digest),
    )
