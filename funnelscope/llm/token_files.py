"""Read and write token ids as Huffman-coded binary files with block-level random access.

A dataset is a directory of `data/part-N.tok` files sorted by ascending `doc_id`, plus a Parquet
`manifest` of their frames, which is written last. All numbers are little-endian.

    file    "HUFTOK01", u32 ids per block, u32 vocabulary size, u8 code length per id,
            u32 CRC-32 of the header; followed by the frames
    frame   u32 document count, u32 block count, i64 doc_id per document, u8 doc_id validity flag
            per document, u32 token count per document, u64 bit offset per block, the encoded bits,
            u32 CRC-32 of the frame

All files share one Huffman code, built from corpus-wide token frequencies.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.llm.common.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    split_batches,
)
from funnelscope.llm.common.ranks import range_partition
from funnelscope.llm.common.rows import select_id_and_text
from funnelscope.llm.common.storage import (
    create_output_dir,
    get_qualified_uri,
    new_file,
    open_file,
    get_part_filename,
)
from funnelscope.llm.common.tokens import Encoder, Vocabulary
from funnelscope.llm.huffman import HuffmanCode, compute_code_lengths
from funnelscope.session import materialize

_MAGIC = b"HUFTOK01"
_FILE_HEADER_FORMAT = "<8sII"
_FRAME_HEADER_FORMAT = "<II"
_MANIFEST_SCHEMA = "file string, offset long, size long, start long, n_ids long"


class TokenFileLayout(NamedTuple):
    """Maximum code length in bits, ids between checkpoints, and uncompressed frame size."""

    max_code_bits: int = 20
    block_ids: int = 512
    frame_bytes: int = 1 << 20


DEFAULT_LAYOUT = TokenFileLayout()


class _Frame(NamedTuple):
    doc_ids: pa.Array
    n_tokens: np.ndarray
    checkpoints: np.ndarray
    bits: bytes

    def pack(self) -> bytes:
        parts = (
            struct.pack(_FRAME_HEADER_FORMAT, len(self.doc_ids), len(self.checkpoints)),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_valid().to_numpy(zero_copy_only=False),
            self.n_tokens.astype("<u4"),
            self.checkpoints.astype("<u8"),
            self.bits,
        )
        return _append_checksum(b"".join(parts))

    @classmethod
    def unpack(cls, data_with_checksum: bytes) -> _Frame:
        data = _verify_and_strip_checksum(data_with_checksum)
        n_docs, n_blocks = struct.unpack_from(_FRAME_HEADER_FORMAT, data)
        columns = []
        offset = struct.calcsize(_FRAME_HEADER_FORMAT)
        for dtype, count in (
            ("<i8", n_docs),
            ("?", n_docs),
            ("<u4", n_docs),
            ("<u8", n_blocks),
        ):
            columns.append(np.frombuffer(data, dtype, count, offset).copy())
            offset += columns[-1].nbytes
        doc_ids, has_id, n_tokens, checkpoints = columns
        return cls(
            pa.array(doc_ids, mask=~has_id), n_tokens, checkpoints, data[offset:]
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: TokenFileLayout = DEFAULT_LAYOUT,
) -> None:
    """Tokenize each row's `text`, append the end-of-text id, and write the ids to a new directory.

    A null or empty text produces only the end-of-text id. Null `doc_id`s sort first, and rows with
    the same `doc_id` are ordered deterministically by a hash of their tokens. Empty input gives an
    empty manifest, and other columns are ignored. A text is tokenized in blocks of words, but all
    of its ids are Huffman-encoded at once.
    """
    spark = docs.sparkSession
    data_dir = create_output_dir(spark, f"{folder}/data")
    encoder = Encoder(spark, vocabulary)
    id_dtype = np.min_scalar_type(encoder.n_ids - 1).newbyteorder("<")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, ids, offsets in encoder.encode(batches):
            packed_ids = to_binary_array(ids.astype(id_dtype), offsets)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": packed_ids})

    tokenized_df = select_id_and_text(docs).mapInArrow(
        tokenize_partition, "doc_id long, ids binary"
    )
    tokens_df = materialize(
        tokenized_df.withColumn("tie", F.xxhash64("ids")), compression="zstd"
    )
    code_lengths = compute_code_lengths(
        _count_token_ids(tokens_df, id_dtype, encoder.n_ids), layout.max_code_bits
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "ids", layout.frame_bytes)
        if (first_chunk := next(chunks, None)) is not None:
            yield _write_file(
                data_dir, chain([first_chunk], chunks), id_dtype, code_lengths, layout
            )

    sorted_df = range_partition(tokens_df, "doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    manifest_df = sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    _with_corpus_start(materialize(manifest_df)).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, first: int = 0, stop: int = 2**62
) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32).

    `start` is the document's token offset in the corpus. Only documents that start in
    `[first, stop)` are returned, and only their blocks are decoded. A corrupt file raises an error.
    """
    data_dir = get_qualified_uri(spark, f"{folder}/data")
    overlaps_range = (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > first)
    manifest_df = spark.read.parquet(f"{folder}/manifest").filter(overlaps_range)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for filename, file_entries in groupby(entries, itemgetter("file")):
            with open_file(f"{data_dir}/{filename}") as file:
                code, ids_per_block = _read_header(file)
                for entry in file_entries:
                    frame = _Frame.unpack(file.read_at(entry["size"], entry["offset"]))
                    yield _decode_documents(
                        frame, code, ids_per_block, entry["start"], (first, stop)
                    )

    # Manifest rows are tiny but expensive to process, so Spark must not coalesce these partitions.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = manifest_df.repartitionByRange(
        n_partitions, "start"
    ).sortWithinPartitions("start")
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_token_ids(
    tokens_df: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Return the corpus-wide frequency of each token id in the vocabulary."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_counts = np.zeros(vocab_size, np.int64)
        for chunk in split_batches(batches, "ids", 1 << 21):
            id_counts += np.bincount(
                to_bytes_and_offsets(chunk["ids"])[0].view(id_dtype),
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(id_counts), "n": id_counts[id_counts > 0]}
        )

    partials_df = tokens_df.select("ids").mapInArrow(count_partition, "id long, n long")
    totals = partials_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _write_file(
    folder: str,
    chunks: Iterator[pa.RecordBatch],
    id_dtype: np.dtype,
    code_lengths: np.ndarray,
    layout: TokenFileLayout,
) -> pa.RecordBatch:
    """Write one frame per chunk and return the manifest rows, with `start` relative to the file."""
    code = HuffmanCode(code_lengths)
    filename = get_part_filename(".tok")
    entries = []
    start = 0
    with new_file(folder, filename) as file:
        header = struct.pack(
            _FILE_HEADER_FORMAT, _MAGIC, layout.block_ids, len(code_lengths)
        )
        offset = file.write(_append_checksum(header + code_lengths.tobytes()))
        for chunk in chunks:
            data, doc_offsets = to_bytes_and_offsets(chunk["ids"])
            ids, n_tokens = (
                data.view(id_dtype),
                np.diff(doc_offsets) // id_dtype.itemsize,
            )
            bits, checkpoints = code.encode(ids, layout.block_ids)
            size = file.write(
                _Frame(chunk["doc_id"], n_tokens, checkpoints, bits).pack()
            )
            entries.append(
                dict(
                    file=filename, offset=offset, size=size, start=start, n_ids=len(ids)
                )
            )
            offset, start = offset + size, start + len(ids)
    return pa.RecordBatch.from_pylist(entries)


def _with_corpus_start(manifest_df: DataFrame) -> DataFrame:
    """Convert each frame's `start` from a file-relative to a corpus-wide token offset.

    The unpartitioned window only processes one row per file.
    """
    file_totals_df = manifest_df.groupBy("file").agg(F.sum("n_ids").alias("n_ids"))
    file_start = F.sum("n_ids").over(Window.orderBy("file")) - F.col("n_ids")
    joined_df = manifest_df.join(
        file_totals_df.select("file", file_start.alias("earlier")), "file"
    )
    return joined_df.withColumn("start", F.col("start") + F.col("earlier")).drop(
        "earlier"
    )


def _read_header(file: pa.NativeFile) -> tuple[HuffmanCode, int]:
    fixed_size = struct.calcsize(_FILE_HEADER_FORMAT)
    magic, ids_per_block, vocab_size = struct.unpack(
        _FILE_HEADER_FORMAT, file.read_at(fixed_size, 0)
    )
    if magic != _MAGIC:
        raise ValueError("not a token file")
    header = _verify_and_strip_checksum(file.read_at(fixed_size + vocab_size + 4, 0))
    return (
        HuffmanCode(np.frombuffer(header, np.uint8, offset=fixed_size)),
        ids_per_block,
    )


def _decode_documents(
    frame: _Frame,
    code: HuffmanCode,
    ids_per_block: int,
    frame_start: int,
    token_range: tuple[int, int],
) -> pa.RecordBatch:
    """Decode the frame's documents that start in `token_range`, from the nearest checkpoint."""
    offsets = sizes_to_offsets(frame.n_tokens)
    first_doc, stop_doc = np.searchsorted(frame_start + offsets[:-1], token_range)
    offsets = offsets[first_doc : stop_doc + 1]
    first_block = offsets[0] // ids_per_block
    stop_block = -(-offsets[-1] // ids_per_block)
    ids = code.decode(
        frame.bits, frame.checkpoints[first_block:stop_block], ids_per_block
    ).ravel()
    return pa.record_batch(
        {
            "doc_id": frame.doc_ids[first_doc:stop_doc],
            "start": frame_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(
                ids.astype("<u4", copy=False), offsets - first_block * ids_per_block
            ),
        }
    )


def _append_checksum(data: bytes) -> bytes:
    return data + zlib.crc32(data).to_bytes(4, "little")


def _verify_and_strip_checksum(data_with_checksum: bytes) -> bytes:
    data = data_with_checksum[:-4]
    if zlib.crc32(data).to_bytes(4, "little") != data_with_checksum[-4:]:
        raise ValueError("a token file is damaged: a checksum does not match")
    return data
