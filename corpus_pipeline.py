"""Turn raw documents into token chunks, each with its position in a packed training sequence."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelscope.llm import stages
from funnelscope.llm.common.rows import read_table
from funnelscope.llm.packing import assemble_sequences
from funnelscope.session import (
    build_session,
    list_file_names,
    resolve_output_dir,
    temporary_steps,
)
from funnelscope.sinks.files import write_table

STAGES = [
    ("language_id", stages.filter_languages),
    ("near_dedup", stages.deduplicate),
    ("decontamination", stages.decontaminate),
    ("packing", stages.pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, target: str | None = None, *, resume: bool = False
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the last stage's output.

    Each stage writes Parquet to `corpus/<name>` under the target, and the next stage reads it from
    there. With `resume`, an interrupted run restarts at the first incomplete stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    corpus_dir = f"{resolve_output_dir(spark, target)}/corpus"
    for name, stage in STAGES:
        resume = resume and "_SUCCESS" in list_file_names(spark, f"{corpus_dir}/{name}")
        if not resume:
            with temporary_steps(spark):
                write_table(stage(spark, docs, sf_dir), f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="the folder to write to")
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )
    parser.add_argument(
        "--assemble", action="store_true", help="also write a row per sequence"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    packed_df = run(spark, args.source, args.target, resume=args.resume)
    if args.assemble:
        write_table(assemble_sequences(packed_df), f"{args.target}/corpus/sequences")


if __name__ == "__main__":
    main()
