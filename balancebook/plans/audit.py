"""Append-only run log: one event per step start and end, and the current state of each step.

Events are written outside the data writes they describe, so a failed write
is still logged.  The current state is derived, never updated in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.plans.store import RUN_LOG, Store
from balancebook.schemas import RUN_LOG as RUN_LOG_SCHEMA


def new_run_id() -> str:
    return uuid.uuid4().hex


class RunLog:
    def __init__(self, store: Store, run_id: str | None = None):
        self.store = store
        self.run_id = run_id or new_run_id()

    def event(self, step: str, table: str, status: str, rows: int | None = None, message: str | None = None) -> None:
        row = (self.run_id, step, table, status, rows, dt.datetime.now(dt.timezone.utc), message)
        self.store.append(RUN_LOG, self.store.spark.createDataFrame([row], RUN_LOG_SCHEMA))

    def events(self, rows: DataFrame, step: str, status: str) -> None:
        """One event for each row of ``table_name``, ``rows_loaded`` and ``message``, written together."""
        self.store.append(RUN_LOG, rows.withColumns({"run_id": F.lit(self.run_id), "step": F.lit(step), "status": F.lit(status),
                                                     "event_time": F.lit(dt.datetime.now(dt.timezone.utc))}))

    @contextmanager
    def step(self, step: str, table: str):
        """Log STARTED, then SUCCESS with the rows and message the body reports, or FAILED with the error."""
        self.event(step, table, "STARTED")
        result = {"rows": None}
        try:
            yield result
        except Exception as exc:
            self.event(step, table, "FAILED", result["rows"], f"{type(exc).__name__}: {exc}")
            raise
        self.event(step, table, "SUCCESS", result["rows"], result.get("message"))


def current_state(log: DataFrame) -> DataFrame:
    """Latest state per (run, step, table) with its start and end times."""
    return log.groupBy("run_id", "step", "table_name").agg(
        F.max_by("status", "event_time").alias("status"),
        F.max_by("rows_loaded", "event_time").alias("rows_loaded"),
        F.min(F.when(F.col("status") == "STARTED", F.col("event_time"))).alias("start_time"),
        F.max(F.when(F.col("status") != "STARTED", F.col("event_time"))).alias("end_time"),
        F.max_by("message", "event_time").alias("message"))


def latest_run(log: DataFrame) -> DataFrame:
    """The events of the most recently started run."""
    last = log.groupBy("run_id").agg(F.min("event_time").alias("_t")).orderBy(F.col("_t").desc()).limit(1)
    return log.join(last.select("run_id"), "run_id")
