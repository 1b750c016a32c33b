"""Spark session configuration and temporary storage in the cluster's shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Spark's default limits allow a runtime Bloom filter only up to a few hundred thousand deals.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "128m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "8000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "8000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 26),
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own JARs, and a per-session class loader slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_step_stack: ContextVar[list[str]] = ContextVar("steps")


def build_session(
    name: str = "funnelscope", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Jobs also run on any other session."""
    conf = {**SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=conf).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelscope-"))
    return sc.getCheckpointDir()


def new_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/funnelscope/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, target: str | None) -> str:
    """Return a job's output directory: `target` if given, otherwise a new temporary path."""
    return target.rstrip("/") if target else new_temp_dir(spark, "output")


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that `materialize` wrote inside the `with` block.

    A job's DataFrame may read from those tables, so run all actions on it inside the block.
    """
    temp_paths: list[str] = []
    token = _step_stack.set(temp_paths)
    try:
        yield
    finally:
        _step_stack.reset(token)
        for path in temp_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame,
    *,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, using `reader` if given.

    This avoids recomputation when the result is reused, and truncates its lineage in a way that
    survives executor loss.
    """
    spark = reader or rows.sparkSession
    path = new_temp_dir(spark, "step")
    _step_stack.get([]).append(path)
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_file_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_file_versions(rows: DataFrame) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of each of a DataFrame's input files."""
    spark, versions = rows.sparkSession, {}
    for uri in rows.inputFiles():
        fs, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
        status = fs.getFileStatus(hadoop_path)
        versions[uri] = status.getLen(), status.getModificationTime()
    return versions
