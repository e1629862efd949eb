"""Batch and streaming jobs that score new records and requests."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.row_checks import is_scorable
from gangway.functions.values import evaluate_once
from gangway.models.grids import RANDOM_FOREST, Setting
from gangway.models.scoring import (
    Model,
    prediction,
    routed_probability,
    score,
    model_version_as_of,
)
from gangway.models.search import fit_model
from gangway.operators.requests import get_valid_requests
from gangway.plans.inputs import load_current_model, saved_models, read_text_table
from gangway.roles import PASSENGER_ROLES
from gangway.session import run_concurrently
from gangway.sources.mllib_export import export_model
from gangway.sources.mllib_models import FAMILY_OF_CLASS
from gangway.sources.model_store import load_model, save_model
from gangway.sources.tables import read_table, replace_table, stream_table
from gangway.streaming.monitoring import RequestOutcomes
from gangway.streaming.runtime import has_checkpoint
from gangway.streaming.serving import PredictionUpserts, RequestServer
from gangway.workspace import resolve_output_folder


def score_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all new records with the deployed model and overwrite the stored predictions."""
    scored_df = score(
        read_table(spark, data_dir, "new_passengers"),
        load_current_model(spark, data_dir),
    )
    columns = (
        "record_id",
        "passenger_id",
        "probability",
        "prediction",
        "prediction_label",
    )
    folder = resolve_output_folder(spark, output_dir, "predictions")
    return replace_table(scored_df.select(*columns), f"{folder}/batch_predictions")


def prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new records whose prediction differs between the deployed and previous models."""
    current_model, previous_model = saved_models(spark, data_dir, newest=2)
    probabilities = F.struct(
        previous_model.probability().alias("previous_probability"),
        current_model.probability().alias("current_probability"),
    )
    return (
        read_table(spark, data_dir, "new_passengers")
        .filter(is_scorable(PASSENGER_ROLES))
        .select("record_id", "passenger_id", evaluate_once(probabilities).alias("both"))
        .select("record_id", "passenger_id", "both.*")
        .withColumn("current_prediction", prediction("current_probability"))
        .filter(F.col("current_prediction") != prediction("previous_probability"))
    )


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each valid request for auditing, using the model version active at `received_at`."""
    models = saved_models(spark, data_dir)
    requests_df = get_valid_requests(read_text_table(spark, data_dir, "score_requests"))
    models_by_version = {model.version: model for model in models}
    return (
        requests_df.withColumn(
            "model_version", model_version_as_of(F.col("received_at"), models)
        )
        .withColumn(
            "probability", routed_probability(F.col("model_version"), models_by_version)
        )
        .select("request_id", "model_version", "probability")
        .dropDuplicates(["request_id"])
        .withColumn("prediction", prediction("probability"))
    )


def export_models_for_spark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each registered model in MLlib format to its own `version-N` folder.

    Returns the test set scored by the exported models, loaded and applied using only Spark.
    """
    folder = resolve_output_folder(spark, output_dir, "exports")
    models = saved_models(spark, data_dir)

    def export_and_load(model: Model) -> list[PipelineModel]:
        version_dir = f"{folder}/version-{model.version}"
        export_model(spark, model, version_dir)
        return [
            PipelineModel.load(f"{version_dir}/{component}")
            for component in ("preprocessor", "classifier")
        ]

    pipelines = run_concurrently(
        spark, [partial(export_and_load, model) for model in models], 8
    )
    df = read_table(spark, data_dir, "holdout_passengers")
    input_columns = df.columns
    for model, (preprocessor, classifier) in zip(models, pipelines):
        prediction_struct = F.struct(
            F.lit(model.version).cast("bigint").alias("model_version"),
            "passenger_id",
            F.lit(FAMILY_OF_CLASS[type(classifier.stages[0]).__name__]).alias(
                "loaded_family"
            ),
            vector_to_array("probability")[1].alias("probability"),
            F.col("prediction").cast("int").alias("prediction"),
        )
        scored_df = classifier.transform(preprocessor.transform(df))
        df = scored_df.select(
            *df.columns, prediction_struct.alias(f"reply_{len(df.columns)}")
        )
    return df.select(F.inline(F.array(*df.columns[len(input_columns) :])))


def serve_requests_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the request stream with the deployed model and return one response per request.

    A rerun on the same folder processes only new requests, using the model deployed at that time.
    """
    folder = resolve_output_folder(spark, output_dir, "serving")
    server = RequestServer(spark, folder, load_current_model(spark, data_dir))
    server.catch_up(stream_table(spark, data_dir, "score_requests"))
    return server.replies().select(
        "request_id", "accepted", "prediction", "prediction_label"
    )


def train_then_serve_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, then score the request stream using only the saved model.

    A restart on the same folder reuses the saved model, so all responses come from the same model.
    """
    folder = resolve_output_folder(spark, output_dir, "serving")
    if not has_checkpoint(spark, folder):
        passengers_df = read_table(spark, data_dir, "passengers")
        model = fit_model(passengers_df, PASSENGER_ROLES, Setting.of(RANDOM_FOREST))
        save_model(spark, model, f"{folder}/model")

    server = RequestServer(spark, folder, load_model(spark, f"{folder}/model"))
    server.catch_up(stream_table(spark, data_dir, "score_requests"))
    accepted_df = server.replies().filter("accepted")
    return accepted_df.select(
        "request_id", "probability", "prediction", "prediction_label"
    )


def upsert_predictions_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the stream of new records and upsert the latest prediction for each passenger."""
    folder = resolve_output_folder(spark, output_dir, "predictions")
    job = PredictionUpserts(spark, folder, load_current_model(spark, data_dir))
    job.catch_up(stream_table(spark, data_dir, "new_passengers"))
    return job.predictions.read().select(
        "passenger_id", "record_id", "probability", "prediction"
    )


def request_outcomes_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the request log into hourly counts of requests, rejections and predicted survivors."""
    folder = resolve_output_folder(spark, output_dir, "outcomes")
    job = RequestOutcomes(spark, folder, load_current_model(spark, data_dir))
    job.catch_up(stream_table(spark, data_dir, "score_requests"))
    return job.hours.read().withColumnRenamed(
        "predicted_positives", "predicted_survivors"
    )
