"""File I/O from within tasks, for formats that Spark has no writer for.

Works with any filesystem Arrow supports: a local mount, HDFS, S3, Google Cloud Storage or Azure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from funnelscope.session import list_file_names, resolve_hadoop_path


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create an output directory and return its qualified URI. Raise if it is not empty."""
    if list_file_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty; name a new folder")
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    return get_qualified_uri(spark, folder)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_part_filename(suffix: str) -> str:
    """Return the current task's part filename, which is stable across retries."""
    return f"part-{TaskContext.get().partitionId():06d}{suffix}"


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so a failed task leaves no partial output."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
