"""Small test corpora and reference implementations of the operators. All text is synthetic."""

from __future__ import annotations

import re
from base64 import b32encode
from functools import cache
from hashlib import sha1
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from funnelscope.llm.common.tokens import load_word_vocabulary

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "row key rank digest shard slot score words place size node tile _slice _place _origin _salt "
    "_group n_words verdict keeper start offset ids message event part vector payload owner "
    "lines dropped high low layer path"
).split()

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "?!"),
    (9005, "Ünïcode ΟΔΟΣ İ é ́x 𝒜 漢字 \x00\x1c <|endoftext|> it's"),
    (9006, "a row that is repeated"),
    (9006, "a row that is repeated"),
    (9006, "another text under the same id"),
    (None, "a text without an id"),
    (-9007, "x" * 3_000),
]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, arrow_schema)
    extra_columns = {
        name: F.lit("extra")
        for name in COLLIDING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def random_text(rng: Random, n_words: int, alphabet: str = "aeioulmnrst") -> str:
    word_lengths = (rng.randint(2, 11) for _ in range(n_words))
    return " ".join("".join(rng.choices(alphabet, k=length)) for length in word_lengths)


def words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercased)


@cache
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str | None) -> list[int]:
    encoded = tokenizer(load_word_vocabulary().path).encode(
        text or "", add_special_tokens=False
    )
    return [*encoded.ids, 1]


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sha1_base32(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def find_connected_components(n_nodes: int, edges) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst].copy():
                components[node] = components[src]
    return components


def least_id(ids) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
