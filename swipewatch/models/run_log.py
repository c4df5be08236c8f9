"""Experiment tracking for training and scoring runs, stored as Parquet and JSON in one folder."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from swipewatch.sources import storage, tables

log = logging.getLogger(__name__)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class Run:
    """An active run. Its ``params`` and ``metrics`` are saved when it ends."""

    spark: SparkSession
    run_id: str
    artifacts: str
    started: datetime
    params: dict[str, object] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)

    def save_json(self, name: str, document: Any) -> None:
        """Save a small JSON document as a run artifact."""
        storage.write_json(self.spark, f"{self.artifacts}/{name}.json", document)


class RunLog:
    """A tracking store in ``folder`` for runs, their entries, confusion matrices and notices."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def runs(self) -> DataFrame:
        """Return one row per run that has ended."""
        return tables.read_table_or_empty(self.spark, self.folder, "tracking_runs")

    def entries(self, run_id: str | None = None) -> DataFrame:
        """Return one row per logged parameter or metric, optionally filtered by ``run_id``."""
        entries_df = tables.read_table_or_empty(self.spark, self.folder, "run_entries")
        return (
            entries_df if run_id is None else entries_df.filter(col("run_id") == run_id)
        )

    def param(self, run_id: str, key: str) -> str:
        """Return a run parameter's latest value, or raise ``LookupError`` if none was logged."""
        condition = (col("kind") == "param") & (col("entry_key") == key)
        param_df = self.entries(run_id).filter(
            condition & col("text_value").isNotNull()
        )
        latest = param_df.orderBy(desc("logged_at")).first()
        if latest is None:
            raise LookupError(f"Run {run_id} in {self.folder} has logged no {key}")
        return latest.text_value

    def artifact(self, run_id: str, name: str) -> Any:
        """Load a JSON artifact saved by :meth:`Run.save_json`."""
        return storage.read_json(self.spark, f"{self._artifacts(run_id)}/{name}.json")

    def confusion_matrices(self) -> DataFrame:
        """Return the holdout confusion matrices, one row per threshold selection for a model."""
        return tables.read_table_or_empty(self.spark, self.folder, "confusion_matrices")

    def notices(self) -> DataFrame:
        """Return the recorded notifications. Downstream consumers are responsible for delivery."""
        return tables.read_table_or_empty(self.spark, self.folder, "notices")

    def record_notice(self, subject: str, body: str) -> None:
        """Log a notification and append it to :meth:`notices`."""
        log.info("%s: %s", subject, body)
        tables.append_rows(
            self.spark, self.folder, "notices", [(subject, body, utc_now())]
        )

    @contextmanager
    def start_run(self, experiment: str, run_name: str) -> Iterator[Run]:
        """Track the ``with`` block as a run that ends FINISHED, FAILED or, if interrupted, KILLED."""
        run_id = uuid.uuid4().hex
        run = Run(self.spark, run_id, self._artifacts(run_id), utc_now())
        status = "KILLED"
        try:
            yield run
            status = "FINISHED"
        except Exception:
            status = "FAILED"
            raise
        finally:
            self._store(run, experiment, run_name, status)

    def record_results(
        self,
        results_df: DataFrame,
        experiment: str,
        params: Mapping[str, str],
        metrics: Mapping[str, str],
    ) -> None:
        """Record each row as a finished run. Requires ``run_id`` and ``run_name`` columns.

        ``params`` and ``metrics`` map entry keys to columns. The call is idempotent: existing runs
        are skipped per table, so a retry completes a partial write without adding duplicates.
        """

        def build_entry(
            kind: str, key: str, text_value: Column, number_value: Column
        ) -> Column:
            return struct(
                lit(kind).alias("kind"),
                lit(key).alias("entry_key"),
                text_value.cast("string").alias("text_value"),
                number_value.cast("double").alias("number_value"),
            )

        now = lit(utc_now().isoformat()).cast("timestamp_ntz")
        null = lit(None)
        entries = array(
            *[
                build_entry("param", key, col(name), null)
                for key, name in params.items()
            ],
            *[
                build_entry("metric", key, null, col(name))
                for key, name in metrics.items()
            ],
        )
        run_cols = [
            lit(experiment),
            "run_name",
            lit("FINISHED"),
            lit("active"),
            now,
            now,
        ]
        self.add_unseen_runs(
            "run_entries", results_df.select("run_id", inline(entries), now)
        )
        self.add_unseen_runs("tracking_runs", results_df.select("run_id", *run_cols))

    def add_unseen_runs(self, table: str, df: DataFrame) -> None:
        """Append rows whose ``run_id`` is not yet in ``table``, matching columns by position."""
        existing_df = tables.read_table_or_empty(self.spark, self.folder, table)
        new_df = df.toDF(*existing_df.columns).join(existing_df, "run_id", "left_anti")
        new_df.write.mode("append").parquet(tables.table_path(self.folder, table))

    def _artifacts(self, run_id: str) -> str:
        return f"{self.folder}/artifacts/{run_id}"

    def _store(self, run: Run, experiment: str, run_name: str, status: str) -> None:
        ended_at = utc_now()
        params = {key: value for key, value in run.params.items() if value is not None}
        entries = [("param", key, str(value), None) for key, value in params.items()]
        entries += [("metric", key, None, value) for key, value in run.metrics.items()]
        rows = [(run.run_id, *entry, ended_at) for entry in entries]
        tables.append_rows(self.spark, self.folder, "run_entries", rows)
        row = (
            run.run_id,
            experiment,
            run_name,
            status,
            "active",
            run.started,
            ended_at,
        )
        tables.append_rows(self.spark, self.folder, "tracking_runs", [row])
        log.info("Run %s (%s) %s: %s", run.run_id, run_name, status, run.metrics)
