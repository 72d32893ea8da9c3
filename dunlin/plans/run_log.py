"""Run log that records each job's start time, parameters and final status."""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.sources.table import WriteResult, Table

STARTED = "INICIADO"
COMPLETED = "COMPLETADO"
SUCCESS = "SUCCESS"
WARNING = "WARNING"
ERROR = "ERROR"
FINISHED_STATUSES = [COMPLETED, SUCCESS, WARNING]

# Stage name used to log a full pipeline run.
WHOLE_RUN = "CORRIDA"


@dataclass
class StepOutcome:
    """Values for a step's final log entry, set by the caller inside the `with` block."""

    status: str = COMPLETED
    changes: WriteResult = WriteResult()
    message: str | None = None


class RunLog:
    def __init__(self, table: Table):
        self.table = table

    @contextmanager
    def step(
        self, stage_name: str, process_date: date, **parameters: object
    ) -> Iterator[StepOutcome]:
        """Log the start and end of a block. Exceptions are logged with their message and re-raised."""
        step_metadata = {
            "stage_name": stage_name,
            "fecha_proceso": process_date,
            "execution_parameters": json.dumps(
                {"fecha_proceso": process_date, **parameters}, default=str
            ),
        }
        start_time = time.monotonic()
        self._append(step_metadata, StepOutcome(STARTED), duration=None)
        outcome = StepOutcome()
        try:
            yield outcome
        except Exception as exc:
            self._append(
                step_metadata,
                StepOutcome(ERROR, message=format_exception(exc)),
                time.monotonic() - start_time,
            )
            raise
        self._append(step_metadata, outcome, time.monotonic() - start_time)

    def _append(
        self,
        step_metadata: dict[str, object],
        outcome: StepOutcome,
        duration: float | None,
    ) -> None:
        now = datetime.now(UTC)
        entry = {
            **step_metadata,
            "log_id": str(uuid4()),
            "registrado_el": now,
            "fecha_registro": now.date(),
            "status": outcome.status,
            "records_processed": outcome.changes.processed,
            "registros_nuevos": outcome.changes.inserted,
            "registros_actualizados": outcome.changes.updated,
            "duration_seconds": duration,
            "message": outcome.message,
            "resumen": (
                json.dumps(outcome.changes.summary, default=str)
                if outcome.changes.summary
                else None
            ),
            "usuario": self.table.spark.sparkContext.sparkUser(),
        }
        self.table.append_row(entry)


def format_exception(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def get_run_history(log_df: DataFrame, process_date: date) -> DataFrame:
    """Return the log entries for a process date, numbered in write order. Each run attempt has about ten."""
    window = Window.partitionBy("fecha_proceso").orderBy("registrado_el")
    is_attempt_start = (F.col("stage_name") == WHOLE_RUN) & (F.col("status") == STARTED)
    return log_df.filter(F.col("fecha_proceso") == process_date).select(
        F.count_if(is_attempt_start).over(window).alias("intento"),
        "stage_name",
        "status",
        F.row_number().over(window).cast("long").alias("orden"),
        "records_processed",
        "registrado_el",
        "message",
    )


def latest_summaries(log_df: DataFrame, process_date: date) -> dict[str, list[dict]]:
    """Return the latest business summary logged by each stage for a process date."""
    summaries = log_df.filter(
        (F.col("fecha_proceso") == process_date) & F.isnotnull("resumen")
    )
    latest = (
        summaries.groupBy("stage_name")
        .agg(F.max_by("resumen", "registrado_el"))
        .orderBy("stage_name")
    )
    return {stage: json.loads(summary) for stage, summary in latest.collect()}
