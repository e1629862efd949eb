"""Passenger table schemas and helpers for reading and overwriting tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gangway.sources.files import check_streamable, is_folder

_PASSENGER_FIELDS = (
    "pclass int, full_name string, sex string, age double, sibsp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)

SCHEMAS = {
    "passengers": f"passenger_id bigint, survived int, {_PASSENGER_FIELDS}",
    "holdout_passengers": f"passenger_id bigint, survived int, {_PASSENGER_FIELDS}",
    "new_passengers": (
        f"record_id bigint, batch_id bigint, passenger_id bigint, {_PASSENGER_FIELDS}, "
        "booked_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "manifest_lines": "line_id bigint, file_id bigint, line_text string",
    "score_requests": (
        "request_id bigint, caller_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
        "body string"
    ),
    "run_events": (
        "event_id bigint, run_id bigint, parent_run_id bigint, run_name string, "
        "run_status string, event_at timestamp_ntz"
    ),
    "fold_scores": (
        "score_id bigint, search_id bigint, model_family string, setting_no int, fold_no int, "
        "params string, auc double, logged_at timestamp_ntz"
    ),
}

# Limit the micro-batch size when processing a backlog, and never skip files because of their age.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30), "maxFileAge": "36500d"}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, table_name))


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, **options: str
) -> DataFrame:
    """Stream a table's existing and newly arriving files."""
    path = table_path(data_dir, table_name)
    if not is_folder(spark, path):
        # The streaming file source accepts a single file only through a glob pattern.
        path = table_path(data_dir, f"{{{table_name}}}")
    return stream_parquet(spark, path, SCHEMAS[table_name], **options)


def stream_parquet(
    spark: SparkSession, folder: str, schema: str, **options: str
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from `folder`."""
    check_streamable(spark, folder)
    return (
        spark.readStream.schema(schema)
        .options(**STREAM_OPTIONS | options)
        .parquet(folder)
    )


def replace_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table in `folder` with `rows` and return a DataFrame that reads it back.

    With `partition_by`, each partition folder can be read as a separate table, so a single pass
    over the data can populate several tables.
    """
    (
        rows.write.format(file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .save(folder)
    )
    written_df = (
        rows.sparkSession.read.format(file_format).schema(rows.schema).load(folder)
    )
    return written_df.select(*rows.columns)
