"""Streaming inference: reply to scoring requests and upsert the latest prediction per passenger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gangway.models.scoring import Model, score
from gangway.operators.requests import PASSENGER_REQUEST, RequestFormat, parse_requests
from gangway.sources.revisions import UpsertTable
from gangway.streaming.runtime import (
    StreamJob,
    build_append_writer,
    deduplicate_stream,
    build_update_writer,
)

REQUEST_SCHEMA = "request_id bigint, body string"
REPLY_SCHEMA = (
    "request_id bigint, model_version bigint, probability double, prediction int, "
    "prediction_label string, rejected_body string, accepted boolean"
)


class RequestServer(StreamJob):
    """Scores a stream of (request_id, body) rows and writes exactly one reply per request.

    Replies to invalid requests have `accepted` set to false and include the original body. The
    checkpoint is model-independent, so to deploy a new model, restart with it on the same folder.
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

    def replies(self) -> DataFrame:
        return self.spark.read.schema(REPLY_SCHEMA).parquet(f"{self.folder}/replies")

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        is_valid = F.col("is_valid")
        parsed_df = parse_requests(source_df.select("request_id", "body"), self.fields)
        replies_df = score(parsed_df, self.model, only=is_valid).select(
            "request_id",
            F.lit(self.model.version).cast("bigint").alias("model_version"),
            "probability",
            "prediction",
            "prediction_label",
            F.when(~is_valid, F.col("body")).alias("rejected_body"),
            is_valid.alias("accepted"),
        )
        return build_append_writer(
            deduplicate_stream(replies_df, "request_id"),
            f"{self.folder}/replies",
            "accepted",
        )


class PredictionUpserts(StreamJob):
    """Upserts one prediction per non-null `key`, from its latest record by the `recency` columns.

    Nulls in `recency` sort first. The max aggregation is unaffected by late or replayed records,
    so no watermark is used to drop them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        key: str = "passenger_id",
        recency: tuple[str, ...] = ("booked_at", "record_id"),
    ):
        super().__init__(spark, folder)
        self.model = model
        self.key = key
        self.recency = recency
        self.predictions = UpsertTable(spark, f"{folder}/predictions", [key])

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        latest_df = (
            score(source_df.filter(F.col(self.key).isNotNull()), self.model)
            .groupBy(self.key)
            .agg(
                F.max(F.struct(*self.recency, "probability", "prediction")).alias(
                    "latest"
                )
            )
        )
        return build_update_writer(
            latest_df.select(self.key, "latest.*"), self.predictions.write
        )
