"""Integration tests for the queries and the corpus pipeline on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from funnelscope.llm import queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    token_ids_to_bytes,
    find_connected_components,
    sha1_base32,
    table,
    token_ids,
    words,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def small(sample):
    return sample.replace("sf0.01", "sf0.001")


@pytest.fixture(scope="module")
def texts(small):
    return {row["doc_id"]: row["text"] for row in read_rows(small, "documents")}


def reference_contamination(text, source_dir):
    doc_words = words(text)
    matched_positions = set()
    item_ids = set()
    for row in read_rows(source_dir, "benchmark"):
        item_words = words(row["text"])
        ngrams = {tuple(item_words[n : n + 13]) for n in range(len(item_words) - 12)}
        for start in (
            n for n in range(len(doc_words)) if tuple(doc_words[n : n + 13]) in ngrams
        ):
            matched_positions.update(range(start, start + 13))
            item_ids.add(str(row["item_id"]))
    digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
    return (
        len(doc_words),
        len(matched_positions),
        len(item_ids),
        digest,
        bool(matched_positions) and 20 * len(matched_positions) >= len(doc_words),
    )


def test_identifies_language_of_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    actual = collect_dicts(queries.document_languages(spark, sample))
    held_out = {doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 5 == 0}
    assert (
        len(actual) == len(labels)
        and {r["doc_id"] for r in actual if r["held_out"]} == held_out
    )
    n_correct = sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in actual if row["held_out"]
    )
    assert n_correct > 0.98 * len(held_out)


def test_contamination_matches_reference(spark, small, texts):
    expected = [
        (doc_id, *reference_contamination(text, small))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.benchmark_contamination(spark, small), expected)


def test_embedding_clusters_match_brute_force(spark, sample, tmp_path):
    # The sample has no near-duplicates, so add a noisy copy of each vector (cosine similarity ~0.9).
    originals = np.array([row["embedding"] for row in read_rows(sample, "embeddings")])
    noisy_copies = originals + np.random.default_rng(4).normal(
        0, 0.48 * originals.std(), originals.shape
    )
    vectors = np.vstack([originals, noisy_copies])
    embeddings_df = table(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.9
    components = find_connected_components(
        len(normalized), np.argwhere(adjacency).tolist()
    )
    actual = collect_sorted_tuples(queries.embedding_duplicates(spark, str(tmp_path)))
    assert 0.2 < np.mean([len(component) > 1 for component in components]) < 0.8
    for n, (row, component) in enumerate(zip(actual, components, strict=True)):
        assert row == (n, adjacency[n].sum() - 1, min(component), n == min(component))


def test_duplicate_clusters_match_brute_force(spark, small, texts):
    doc_ids, shingles = sorted(texts), []
    for doc_words in (words(texts[doc_id]) for doc_id in doc_ids):
        shingles.append(
            Counter(
                tuple(doc_words[n : n + 5]) for n in range(max(len(doc_words) - 4, 1))
            )
        )

    def is_similar(a, b):
        intersection = sum(
            min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
        )
        return intersection >= 0.8 * (a.total() + b.total() - intersection)

    pairs = combinations(range(len(doc_ids)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(shingles[a], shingles[b])]
    expected = [
        (doc_ids[n], doc_ids[min(component)], len(component), n == min(component))
        for n, component in enumerate(find_connected_components(len(doc_ids), edges))
    ]
    assert edges
    assert_same_rows(queries.document_duplicates(spark, small), expected)


def test_finds_all_license_phrase_occurrences(spark, sample):
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    expected = []
    for row in read_rows(sample, "documents"):
        doc_words, matches = words(row["text"]), {}
        for label, phrase in zip(
            phrases, map(str.split, phrases.values()), strict=True
        ):
            matches |= {
                n: label
                for n in range(len(doc_words))
                if doc_words[n : n + len(phrase)] == phrase
            }
        bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((row["doc_id"], len(doc_words), len(matches), *bounds, labels))
    assert any(labels for *_, labels in expected)
    assert_same_rows(
        queries.document_licenses(spark, sample).drop("labels", "score"), expected
    )


def test_token_checksums_match_between_files_and_packing(spark, small, texts):
    expected = {
        doc_id: zlib.crc32(token_ids_to_bytes(token_ids(text)))
        for doc_id, text in texts.items()
    }
    tokenized_df = queries.tokenized_documents(spark, small)
    assert dict(collect_sorted_tuples(tokenized_df, "doc_id", "ids_crc32")) == expected
    unsplit_df = queries.packed_documents(spark, small).filter(
        "piece = 0 AND length < 4096"
    )
    assert (
        set()
        < set(collect_sorted_tuples(unsplit_df, "doc_id", "ids_crc32"))
        <= expected.items()
    )


def test_archived_pages_and_shards_round_trip(spark, small, texts):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_rows(small, "pages")
    }
    archived_df = queries.archived_pages(spark, small).drop("record_type", "refers_to")
    assert_same_rows(
        archived_df,
        [(n, len(payload), sha1_base32(payload)) for n, payload in payloads.items()],
    )
    sharded_rows = collect_sorted_tuples(queries.sharded_documents(spark, small))
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in sharded_rows], expected)
    assert all(new_shard in (shard, 8) for *_, shard, _, new_shard in sharded_rows)


def test_each_pipeline_stage_produces_expected_output(spark, small, tmp_path):
    sample_rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_rows(small, "documents")
    ]
    uncontaminated = (
        row for row in sample_rows if not reference_contamination(row[1], small)[1]
    )
    longest_row = max(uncontaminated, key=lambda row: len(row[1]))
    benchmark_text = read_rows(small, "benchmark")[0]["text"]
    bad_rows = [
        (5001, "12345", "en"),
        (5002, f"{longest_row[1]} more", None),
        (5003, benchmark_text, None),
    ]
    oversized_row = (
        5004,
        " ".join(Random(1).choices(longest_row[1].split(), k=150_000)),
        None,
    )
    rows = (
        sample_rows
        + bad_rows
        + sample_rows[:3]
        + [oversized_row]
        + [(*row, None) for row in EDGE_CASE_DOCUMENTS]
    )
    docs = table(spark, rows, "doc_id long, text string, lang string")

    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        stage(spark, docs, small).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_dtypes or name == "packing"
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]
        )
    identified, deduplicated, decontaminated, packed = map(set, ids_by_stage)
    assert identified >= {row[0] for row in sample_rows} | {5002} and not identified & {
        5001,
        9001,
        9002,
    }
    assert (
        5002 not in deduplicated
        and 5003 in deduplicated
        and ids_by_stage[1].count(sample_rows[0][0]) == 1
    )
    contaminated = {
        doc_id
        for doc_id, text, _ in sample_rows + bad_rows
        if reference_contamination(text, small)[-1]
    }
    assert (
        5003 in contaminated and packed == decontaminated == deduplicated - contaminated
    )
    assert ids_by_stage[3].count(5004) == -(-len(token_ids(oversized_row[1])) // 4096)


def test_pipeline_runs_and_resumes_on_empty_tables(spark, small, tmp_path, target):
    for name in ("documents", "benchmark"):
        empty_df = spark.read.parquet(f"{small}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    initial_df = corpus_pipeline.run(spark, str(tmp_path), target)
    resumed_df = corpus_pipeline.run(spark, str(tmp_path), target, resume=True)
    assert initial_df.isEmpty() and resumed_df.inputFiles() == initial_df.inputFiles()


def test_cli_assemble_flag_writes_sequences(spark, small, texts, target, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    corpus_pipeline.main([small, target, "--assemble"])
    sequences = collect_dicts(spark.read.parquet(f"{target}/corpus/sequences"))
    retained_ids = collect_sorted_tuples(
        spark.read.parquet(f"{target}/corpus/decontamination"), "doc_id"
    )
    lengths = [len(row["ids"]) // 4 for row in sequences]
    assert max(lengths) <= 4096 and sum(lengths) == sum(
        len(token_ids(texts[n])) for (n,) in retained_ids
    )
