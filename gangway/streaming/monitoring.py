"""Streaming jobs that maintain monitoring tables for the scoring service and tracked runs.

These jobs use no watermark, so late rows are still aggregated into the correct group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gangway.functions.values import any_of, truncate_to_hour
from gangway.models.preprocessor import Preprocessor
from gangway.models.scoring import Model, score
from gangway.operators.categories import melt_categories
from gangway.operators.requests import PASSENGER_REQUEST, RequestFormat, parse_requests
from gangway.operators.search_logs import get_latest_run_states
from gangway.sources.revisions import UpsertTable
from gangway.streaming.runtime import StreamJob, deduplicate_stream, build_update_writer


class RequestOutcomes(StreamJob):
    """Aggregates hourly request, rejection and prediction metrics.

    Requests are bucketed by `sent_at`, falling back to `received_at` when it is null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        fields: RequestFormat = PASSENGER_REQUEST,
    ):
        super().__init__(spark, folder)
        self.model = model
        self.fields = fields
        self.hours = UpsertTable(spark, f"{folder}/hours", ["hour_start"])

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        hour = truncate_to_hour(F.coalesce("sent_at", "received_at")).alias(
            "hour_start"
        )
        scored_df = score(
            parse_requests(source_df, self.fields), self.model, only=F.col("is_valid")
        )
        outcomes_df = scored_df.select(
            "request_id", hour, "is_valid", "probability", "prediction"
        )
        hourly_metrics_df = (
            deduplicate_stream(outcomes_df, "request_id")
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("requests"),
                F.count_if(~F.col("is_valid")).alias("rejected"),
                F.count_if(F.col("prediction") == 1).alias("predicted_positives"),
                F.avg("probability").alias("mean_probability"),
            )
        )
        return build_update_writer(hourly_metrics_df, self.hours.write)


class UnknownCategories(StreamJob):
    """Counts the categories in valid requests that are not in the preprocessor's vocabulary.

    Only requests with an unknown category reach the state store, so it stays small as long as the
    vocabulary covers incoming traffic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        preprocessor: Preprocessor,
        fields: RequestFormat = PASSENGER_REQUEST,
    ):
        super().__init__(spark, folder)
        self.preprocessor = preprocessor
        self.fields = fields
        self.categories = UpsertTable(
            spark, f"{folder}/categories", ["feature", "category"]
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        columns = self.preprocessor.roles.categorical
        unknown_value_exprs = [
            F.when(self.preprocessor.is_unknown(column), F.col(column)).alias(column)
            for column in columns
        ]
        unknown_df = (
            parse_requests(source_df, self.fields)
            .select("request_id", "received_at", *unknown_value_exprs)
            .filter(any_of(F.col(column).isNotNull() for column in columns))
        )
        category_counts_df = (
            melt_categories(
                deduplicate_stream(unknown_df, "request_id"),
                columns,
                keep=["received_at"],
            )
            .filter(F.col("category").isNotNull())
            .groupBy("feature", "category")
            .agg(
                F.count("*").alias("request_count"),
                F.min("received_at").alias("first_seen"),
                F.max("received_at").alias("last_seen"),
            )
        )
        return build_update_writer(category_counts_df, self.categories.write)


class RunStatus(StreamJob):
    """Maintains the latest state of each run, tolerating late and duplicate events."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.runs = UpsertTable(spark, f"{folder}/runs", ["run_id"])

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return build_update_writer(
            get_latest_run_states(deduplicate_stream(source_df, "event_id")),
            self.runs.write,
        )
