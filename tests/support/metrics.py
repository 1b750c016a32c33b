"""Collect scan and shuffle metrics from executed query plans and Spark event logs."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class QueryMetrics(NamedTuple):
    """Number of rows output by the edit log scans and written by each shuffle."""

    log_rows: int
    shuffles: list[tuple[str, int]]

    @property
    def shuffled_rows(self) -> int:
        return self.shuffled_with("")

    def shuffled_with(self, column: str) -> int:
        """Return the total rows written by shuffles whose schema string contains `column`."""
        return sum(n_rows for schema, n_rows in self.shuffles if column in schema)


def run_and_measure(df: DataFrame) -> QueryMetrics:
    df = df.select("*")
    df.toArrow()
    log_rows, shuffles = 0, []
    for node in _walk_plan(df._jdf.queryExecution().executedPlan()):
        node_type = node.getClass().getSimpleName()
        schema = node.schema().catalogString()
        if node_type == "FileSourceScanExec" and "edit_ts" in schema:
            log_rows += node.metrics().apply("numOutputRows").value()
        elif node_type == "ShuffleExchangeExec":
            shuffles.append(
                (schema, node.metrics().apply("shuffleRecordsWritten").value())
            )
    return QueryMetrics(log_rows, shuffles)


@dataclass
class StageMetrics:
    """A stage's task count, shuffled row count and maximum rows held in memory by one task."""

    name: str
    n_tasks: int = 0
    shuffled_rows: int = 0
    most_rows_held: int = 0


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Record metrics for stages run in the block. The list is filled from an event log on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    stages = []
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            yield stages
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        stages += _parse_stage_metrics(Path(log_dir) / "events")


def _parse_stage_metrics(log_path: Path) -> list[StageMetrics]:
    """Parse per-stage metrics from a Spark event log.

    A task that sorts or builds a hash table is assumed to hold all its input rows in memory.
    """
    stages = {}
    for event in map(json.loads, log_path.read_bytes().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            name = event["Properties"].get("spark.job.description", "")
            stages[event["Stage Info"]["Stage ID"]] = StageMetrics(name)
        elif "Task Metrics" in event and event["Stage ID"] in stages:
            stage = stages[event["Stage ID"]]
            task_metrics = event["Task Metrics"]
            stage.n_tasks += 1
            stage.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            if task_metrics["Peak Execution Memory"]:
                rows_read = task_metrics["Input Metrics"]["Records Read"]
                rows_read += task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                stage.most_rows_held = max(stage.most_rows_held, rows_read)
    return list(stages.values())


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _walk_plan(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
