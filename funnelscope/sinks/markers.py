"""Empty marker files that record completed work, on any file system Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

from funnelscope.session import list_file_names, resolve_hadoop_path


class MarkerStore:
    """A folder of marker files. Creating an empty file is atomic, even on an object store."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def names(self) -> list[str]:
        return list_file_names(self._spark, self._folder)

    def add(self, name: str) -> None:
        fs, marker_path = resolve_hadoop_path(self._spark, f"{self._folder}/{name}")
        fs.create(marker_path).close()
