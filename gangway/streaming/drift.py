"""Streaming drift detection: an incrementally updated daily report and append-only daily alerts."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gangway.operators.drift import Baseline, evaluate_drift, aggregate_drift_stats
from gangway.operators.requests import (
    PASSENGER_REQUEST,
    RequestFormat,
    get_valid_requests,
)
from gangway.sources.files import read_json, write_json
from gangway.sources.revisions import AppendTable, UpsertTable
from gangway.streaming.runtime import StreamJob, deduplicate_stream, build_update_writer

logger = logging.getLogger(__name__)

SECONDS_PER_DAY = 86_400


class DailyDrift(StreamJob):
    """Maintains a drift result per `day`, updated whenever new records for that day arrive.

    The state store holds only aggregates per day and category, not individual records.
    """

    def __init__(
        self, spark: SparkSession, folder: str, baseline: Baseline, day: Column
    ):
        super().__init__(spark, folder)
        self.baseline = baseline.stored(f"{folder}/baseline")
        self.day = day
        self.report = UpsertTable(spark, f"{folder}/report", ["day"])
        self._tallies = UpsertTable(
            spark, f"{folder}/tallies", ["day", *baseline.tally_key]
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        stats_df = aggregate_drift_stats(
            source_df.withColumn("day", self.day), self.baseline, by=["day"]
        )
        return build_update_writer(stats_df, self._revise)

    def _revise(self, updates_df: DataFrame, batch_id: int) -> None:
        self._tallies.write(updates_df, batch_id)
        updated_days_df = self._tallies.read_revision(batch_id).select("day").distinct()
        stats_df = self._tallies.read(as_of=batch_id).join(
            updated_days_df, "day", "semi"
        )
        self.report.write(evaluate_drift(stats_df, self.baseline, by=["day"]), batch_id)


class DriftAlerts(StreamJob):
    """Emits one final drift result per day of valid requests when that day's window closes.

    A request's event time is its send time, capped at its receive time so that client clock skew
    cannot close windows early. A window stays open for `grace_days` extra days and closes on the
    first request dated after that grace period. The watermark then evicts its request IDs and
    aggregates, so the state holds only open windows. Requests that arrive for a closed window are
    recorded in `late_requests` instead of being silently dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: Baseline,
        grace_days: int = 1,
        fields: RequestFormat = PASSENGER_REQUEST,
    ):
        super().__init__(spark, folder)
        self.baseline = baseline.stored(f"{folder}/baseline")
        self.open_days = grace_days + 1
        self.fields = fields
        self.alerts = AppendTable(spark, f"{folder}/alerts")
        self._journal = AppendTable(spark, f"{folder}/journal")

    def late_requests(self) -> DataFrame:
        """Return the raw requests that arrived after their daily window closed."""
        return (
            self._journal.read().filter("late IS NOT NULL").select("late.*").distinct()
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        # Use days since the Unix epoch, where watermarks start, to avoid time zone offsets.
        epoch_day = F.unix_date(F.to_date(F.least("sent_at", "received_at"))).cast(
            "bigint"
        )
        is_on_time = F.unix_date(F.to_date("received_at")) - epoch_day < self.open_days
        on_time_df = (
            source_df.filter(is_on_time)
            .withColumn("day_start", F.timestamp_seconds(epoch_day * SECONDS_PER_DAY))
            .withColumn("day", F.date_from_unix_date(epoch_day))
            .withWatermark("day_start", f"{self.open_days} days")
        )
        feature_columns = dict.fromkeys([*self.baseline.means, *self.baseline.values])
        required_columns = ["request_id", "day_start", "day", *feature_columns]
        valid_df = get_valid_requests(on_time_df, self.fields).select(required_columns)
        deduplicated_df = deduplicate_stream(valid_df, "request_id", within="day_start")
        daily_stats_df = aggregate_drift_stats(
            deduplicated_df, self.baseline, by=["day_start", "day"]
        )

        # Spark silently drops rows behind the watermark, so also send every input row to the sink.
        requests_df = source_df.select(
            F.struct("*").alias("request"),
            F.when(is_on_time, epoch_day).alias("day_no"),
        )
        stats_df = daily_stats_df.drop("day_start").select(F.struct("*").alias("tally"))
        combined_df = stats_df.unionByName(requests_df, allowMissingColumns=True)
        return combined_df.writeStream.outputMode("append").foreachBatch(
            self._close_days
        )

    def _close_days(self, batch_df: DataFrame, batch_id: int) -> None:
        """Journal the finalized aggregates, late requests and observed days, then evaluate drift.

        The latest day in batch N closes earlier windows at the end of batch N + 1. Requests for
        those windows count as late from batch N + 2 onward.
        """
        watermark_state = read_json(self.spark, self._clock_file(batch_id - 1)) or {
            "closed": 0,
            "closing": 0,
        }
        is_late = F.col("day_no").isNull() | (
            F.col("day_no") <= watermark_state["closed"]
        )
        late_request = F.when(is_late, F.col("request")).alias("late")
        self._journal.write(
            batch_df.select("tally", late_request, "day_no").distinct(), batch_id
        )

        journal_df = self._journal.read_revision(batch_id)
        latest_day, stats_count = journal_df.agg(
            F.max("day_no"), F.count("tally")
        ).first()
        if stats_count or batch_id == 0:
            stats_df = journal_df.filter("tally IS NOT NULL").select("tally.*")
            self._send(evaluate_drift(stats_df, self.baseline, by=["day"]), batch_id)
        closing_day = max(
            watermark_state["closing"], (latest_day or 0) - self.open_days
        )
        next_watermark_state = {
            "closed": watermark_state["closing"],
            "closing": closing_day,
        }
        write_json(self.spark, self._clock_file(batch_id), next_watermark_state)

    def _send(self, results_df: DataFrame, batch_id: int) -> None:
        self.alerts.write(results_df, batch_id)
        drifted_df = self.alerts.read_revision(batch_id).filter("overall_drift")
        day_count, first_day, last_day = drifted_df.agg(
            F.count("*"), F.min("day"), F.max("day")
        ).first()
        if day_count:
            message = "Drift alert for %d day(s) from %s to %s; see %s"
            logger.warning(message, day_count, first_day, last_day, self.alerts.folder)

    def _clock_file(self, batch_id: int) -> str:
        """Return the path of a batch's watermark state file.

        Batches alternate between two files so a retry can still read the previous batch's state.
        """
        return f"{self.folder}/clock/{batch_id % 2}.json"
