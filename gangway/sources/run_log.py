"""An append-only log of runs and of cross-validation fold scores from model searches.

Its two tables use the names and columns of the `run_events` and `fold_scores` input tables, so
the jobs that analyse those tables can also run on this log's folder.
"""

import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gangway.models.search import Trial
from gangway.session import create_local_df
from gangway.sources.tables import SCHEMAS

EVENT_SCHEMA = f"{SCHEMAS['run_events']}, params string, metrics map<string, double>, tags map<string, string>"


class RunCancelled(Exception):
    """Raised when a run is cancelled on request."""


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _new_id() -> int:
    return secrets.randbits(63)


@dataclass
class Run:
    """The current state of a tracked run; `params` is a JSON string."""

    name: str
    parent_id: int | None = None
    params: str | None = None
    metrics: dict[str, float | None] = field(default_factory=dict)
    tags: dict[str, str] = field(default_factory=dict)
    run_id: int = field(default_factory=_new_id)


class RunLog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def append(self, *runs: Run, status: str = "FINISHED") -> None:
        """Log one event per run, including its current params, metrics and tags."""
        now = utc_now()
        events = [
            (_new_id(), run.run_id, run.parent_id, run.name, status, now)
            + (run.params, run.metrics, run.tags)
            for run in runs
        ]
        self._append("run_events", events, EVENT_SCHEMA)

    @contextmanager
    def track(self, name: str) -> Iterator[Run]:
        """Log a run's start and final status: FINISHED, or FAILED or KILLED if the block raises."""
        run, status = Run(name), "KILLED"
        self.append(run, status="RUNNING")
        try:
            yield run
            status = "FINISHED"
        except Exception as error:
            status = "KILLED" if isinstance(error, RunCancelled) else "FAILED"
            raise
        finally:
            self.append(run, status=status)

    def append_trials(self, search_id: int, trials: Sequence[Trial]) -> None:
        now = utc_now()
        score_rows = [
            (
                _new_id(),
                search_id,
                setting.family,
                setting.number,
                fold,
                setting.to_json(),
                auc,
                now,
            )
            for setting, fold_aucs in trials
            for fold, auc in enumerate(fold_aucs)
        ]
        self._append("fold_scores", score_rows, SCHEMAS["fold_scores"])

    def events(self) -> DataFrame:
        return self.spark.read.schema(EVENT_SCHEMA).parquet(
            f"{self.folder}/run_events.parquet"
        )

    def _append(self, table_name: str, rows: list[tuple], schema: str) -> None:
        single_partition_df = create_local_df(self.spark, rows, schema).coalesce(1)
        single_partition_df.write.mode("append").parquet(
            f"{self.folder}/{table_name}.parquet"
        )
