"""Ingestion jobs that parse raw CSV files and JSON requests and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway import stages
from gangway.operators.csv_records import (
    validate_records,
    infer_types,
    get_malformed_records,
)
from gangway.operators.requests import find_field_errors, parse_requests
from gangway.plans.inputs import read_text_table
from gangway.roles import PASSENGER_ROLES
from gangway.sources.csv_files import (
    MANIFEST_SCHEMA,
    read_csv_files,
    restore_csv_files,
    extract_file_id,
    stream_csv_files,
)
from gangway.sources.files import exists, temporary_folder
from gangway.sources.tables import read_table, replace_table
from gangway.streaming.ingest import CsvIngest
from gangway.workspace import Workspace, resolve_output_folder


def prepare_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the training and test sets from the raw manifest files.

    Missing ports are imputed with the mode, about 80% of the records get `split` 'train', and
    malformed records go to a quarantine table. Returns the rows as written.
    """
    with temporary_folder(spark, "manifests") as raw_dir:
        restore_csv_files(read_table(spark, data_dir, "manifest_lines"), raw_dir)
        validated_df = read_csv_files(spark, raw_dir, MANIFEST_SCHEMA)
        return stages.prepare(
            validated_df, PASSENGER_ROLES, Workspace(spark, output_dir)
        )


def infer_manifest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each manifest file to detect schema drift."""
    return infer_types(
        read_text_table(spark, data_dir, "manifest_lines"),
        MANIFEST_SCHEMA,
        by=["file_id"],
    )


def quarantine_manifest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a quarantine table of malformed manifest lines and rejection reasons."""
    validated_df = validate_records(
        read_text_table(spark, data_dir, "manifest_lines"), MANIFEST_SCHEMA
    )
    folder = resolve_output_folder(spark, output_dir, "manifests")
    return replace_table(
        get_malformed_records(validated_df), f"{folder}/malformed_lines"
    )


def ingest_manifest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load manifest files into a typed table, processing each file exactly once.

    The archive is restored into the `inbox` folder; a restart loads only newly added files.
    """
    job = CsvIngest(
        spark, resolve_output_folder(spark, output_dir, "manifests"), MANIFEST_SCHEMA
    )
    inbox_dir = f"{job.folder}/inbox"
    if not exists(spark, f"{inbox_dir}/archive/_SUCCESS"):
        restore_csv_files(
            read_table(spark, data_dir, "manifest_lines"), f"{inbox_dir}/archive"
        )
    job.catch_up(stream_csv_files(spark, inbox_dir, MANIFEST_SCHEMA))
    file_id = extract_file_id("source_file").alias("file_id")
    return job.records().select(file_id, *MANIFEST_SCHEMA.columns)


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one typed row per logged request, with null fields for invalid requests.

    Writes two partitions in a single pass: `requests/table=valid`, and
    `requests/table=quarantine`, which retains the original request bodies.
    """
    is_valid = F.col("is_valid")
    requests_df = read_text_table(spark, data_dir, "score_requests").select(
        "request_id", "body"
    )
    routed_df = (
        parse_requests(requests_df)
        .withColumn("body", F.when(~is_valid, F.col("body")))
        .distinct()
        .withColumn("table", F.when(is_valid, "valid").otherwise("quarantine"))
    )
    folder = resolve_output_folder(spark, output_dir, "requests")
    return replace_table(routed_df, f"{folder}/requests", ["table"]).drop(
        "body", "table"
    )


def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level validation errors of each rejected request, with its caller ID."""
    errors_df = find_field_errors(read_text_table(spark, data_dir, "score_requests"))
    return errors_df.select("request_id", "field_name", "caller_id", "fault").distinct()
