"""Collect scan, join and shuffle metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def _walk_plan(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _walk_plan(child)


class ExecutionMetrics:
    """Per-stage metrics for all executed plans, including those run by checkpoints and writes."""

    def __init__(self):
        self.events: list[dict] = []

    def nodes(self) -> list[dict]:
        plans = (
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        )
        return [node for plan in plans for node in _walk_plan(plan)]

    def _by_stage(self, nodes: list[dict], metric: str) -> list[int]:
        accumulator_ids = {
            m["accumulatorId"]
            for node in nodes
            for m in node["metrics"]
            if m["name"] == metric
        }
        counts: dict[tuple, int] = {}
        for event in self.events:
            if event["Event"] == "SparkListenerTaskEnd":
                for update in event["Task Info"]["Accumulables"]:
                    if update["ID"] in accumulator_ids and int(update["Update"]):
                        key = (event["Stage ID"], update["ID"])
                        counts[key] = counts.get(key, 0) + int(update["Update"])
        return list(counts.values())

    def scans(self, path: str) -> list[int]:
        """Return the row count of each file scan whose location contains ``path``."""
        scans = [
            node
            for node in self.nodes()
            if path in node["metadata"].get("Location", "")
        ]
        return self._by_stage(scans, "number of output rows")

    def joins(self) -> list[int]:
        """Return the output row count of each join."""
        joins = [node for node in self.nodes() if "Join" in node["nodeName"]]
        return self._by_stage(joins, "number of output rows")

    def most_exploded(self) -> int:
        """Return the maximum number of rows produced by an explode in a single task."""
        nodes = [node for node in self.nodes() if node["nodeName"] == "Generate"]
        accumulator_ids = {
            metric["accumulatorId"] for node in nodes for metric in node["metrics"]
        }
        task_end_events = [
            event for event in self.events if event["Event"] == "SparkListenerTaskEnd"
        ]
        updates = (
            update
            for event in task_end_events
            for update in event["Task Info"]["Accumulables"]
        )
        return max(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )

    def sorting_aggregates(self) -> int:
        """Count the fallbacks from hash-based to sort-based aggregation across all tasks."""
        return sum(self._by_stage(self.nodes(), "number of sort fallback tasks"))

    def shuffled_bytes(self) -> int:
        """Return the total bytes written by all shuffles."""
        return sum(self._by_stage(self.nodes(), "shuffle bytes written"))

    def shuffles(self) -> list[int]:
        """Return the number of rows written by each shuffle."""
        return self._by_stage(self.nodes(), "shuffle records written")


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Log Spark events to a new folder. The yielded ``ExecutionMetrics`` is populated on exit."""
    folder.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    settings = context.getConf()
    for name in ("compress", "rolling.enabled"):
        settings.set(f"spark.eventLog.{name}", "false")
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        log_uri,
        settings,
        context.hadoopConfiguration(),
    )
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    with open(folder / "work", encoding="utf-8") as log_file:
        metrics.events += map(json.loads, log_file)
