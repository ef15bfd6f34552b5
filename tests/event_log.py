"""Read executed plans and I/O metrics from the Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

# These events account for most of the log size, and no test needs them.
UNLOGGED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


def _iter_plan_operators(plan: dict) -> Iterator[str]:
    yield plan["nodeName"]
    for child in plan["children"]:
        yield from _iter_plan_operators(child)


class EventLog:
    """Reader for the application events logged after this object is created."""

    def __init__(self, spark: SparkSession):
        self._bus = spark.sparkContext._jsc.sc().listenerBus()
        log_dir = Path(spark.sparkContext.getConf().get("spark.eventLog.dir"))
        (self._file,) = log_dir.glob("*.inprogress")
        self._bus.waitUntilEmpty(120_000)
        self._start = self._file.stat().st_size

    def _events(self, event_type: str) -> Iterator[dict]:
        self._bus.waitUntilEmpty(120_000)
        with open(self._file, "rb") as log_file:
            log_file.seek(self._start)
            for line in log_file:
                if line.startswith(b'{"Event"') and event_type.encode() in line[:99]:
                    yield json.loads(line)

    def plan_steps(self) -> dict[str, str]:
        """Map each plan operator to the description of the last SQL execution that used it.

        Covers every executed plan, including those that write intermediate results.
        """
        events = self._events("SQLExecutionStart")
        return {
            operator: event["description"]
            for event in events
            for operator in _iter_plan_operators(event["sparkPlanInfo"])
        }

    def rows_moved(self) -> tuple[int, int]:
        """Return the maximum rows any stage read from files and the maximum any stage wrote."""
        max_counts = Counter()
        for stage in self._events("StageCompleted"):
            for metric in stage["Stage Info"]["Accumulables"]:
                if metric["Name"].endswith(
                    ("input.recordsRead", "output.recordsWritten")
                ):
                    max_counts |= {
                        metric["Name"].rpartition(".")[2]: int(metric["Value"])
                    }
        return max_counts["recordsRead"], max_counts["recordsWritten"]

    def shuffled(self) -> tuple[int, int]:
        """Return the total shuffle records and bytes written across all stages."""
        totals = Counter()
        for stage in self._events("StageCompleted"):
            for metric in stage["Stage Info"]["Accumulables"]:
                if ".shuffle.write." in metric["Name"]:
                    totals[metric["Name"].rpartition(".")[2]] += int(metric["Value"])
        return totals["recordsWritten"], totals["bytesWritten"]
