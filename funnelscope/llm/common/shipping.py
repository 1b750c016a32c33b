"""Helpers for sending data to Python workers: bounded-size model broadcasts and small Arrow batches."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class PortableBroadcast:
    """A broadcast serialized with its class definitions, so executors do not need this package.

    Each worker deserializes the value once and caches it, including any mutations, for as long as
    its tasks use it.
    """

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._parcel = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        payload = self._parcel.value
        if "value" not in payload:
            payload["value"] = cloudpickle.loads(payload.pop("packed"))
        return payload["value"]


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 1 MB, unless a size is already configured.

    Spark's default batches of 10,000 documents use tens of megabytes of off-heap memory in every
    thread that has ever built one, and the allocator does not release that memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "1m")
