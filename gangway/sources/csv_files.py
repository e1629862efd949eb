"""Read raw CSV files with header lines, and restore them from an archive table."""

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.operators.csv_records import (
    CsvField,
    CsvSchema,
    validate_records,
    infer_types,
)
from gangway.sources.files import check_streamable
from gangway.sources.tables import STREAM_OPTIONS

# Passenger manifest fields as (CSV header name, column name, data type).
MANIFEST_SCHEMA = CsvSchema.of(
    ("PassengerId", "passenger_id", "bigint"),
    ("Survived", "survived", "int"),
    ("Pclass", "pclass", "int"),
    ("FullName", "full_name", "string"),
    ("Sex", "sex", "string"),
    ("Age", "age", "double"),
    ("SibSp", "sibsp", "int"),
    ("Parch", "parch", "int"),
    ("Ticket", "ticket", "string"),
    ("Fare", "fare", "double"),
    ("Cabin", "cabin", "string"),
    ("Embarked", "embarked", "string"),
)


def read_csv_files(spark: SparkSession, path: str, schema: CsvSchema) -> DataFrame:
    """Read the CSV files under `path` and validate their records against `schema`."""
    return validate_records(_read_lines(spark.read, path), schema)


def stream_csv_files(
    spark: SparkSession, folder: str, schema: CsvSchema, **options: str
) -> DataFrame:
    """Stream CSV files as they arrive in `folder`, validating them like `read_csv_files`."""
    check_streamable(spark, folder)
    reader = spark.readStream.options(**STREAM_OPTIONS | options)
    return validate_records(_read_lines(reader, folder), schema)


def infer_csv_schema(spark: SparkSession, path: str) -> CsvSchema:
    """Infer the schema of CSV files that share the same header. Requires an extra scan.

    Column names come from the header, with non-alphanumeric characters replaced by '_'.
    """
    lines_df = _read_lines(spark.read, path)
    header_row = (
        lines_df.filter(F.col("_metadata.file_block_start") == 0)
        .select("line_text")
        .first()
    )
    if header_row is None:
        raise ValueError(f"no CSV header under {path}")
    header_names = next(csv.reader([header_row.line_text]))
    string_schema = CsvSchema(
        header_row.line_text,
        tuple(
            CsvField(name, re.sub(r"\W", "_", name), "string") for name in header_names
        ),
    )
    inferred_types = dict(
        infer_types(lines_df, string_schema)
        .select("column_name", "inferred_type")
        .collect()
    )
    typed_fields = (
        field._replace(type_name=inferred_types.get(field.heading, "string"))
        for field in string_schema.fields
    )
    return CsvSchema(string_schema.header, tuple(typed_fields))


def restore_csv_files(archived_lines_df: DataFrame, folder: str) -> None:
    """Write archived lines (file_id, line_id, line_text) as text files partitioned by file_id.

    Lines are range-partitioned evenly across tasks, so a very large file is written as several
    ordered part files instead of by a single task.
    """
    (
        archived_lines_df.orderBy("file_id", "line_id")
        .select("file_id", "line_text")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("file_id")
        .text(folder)
    )


def extract_file_id(path_col: str) -> Column:
    """Extract the archive's file_id from the path of a file written by `restore_csv_files`."""
    path_suffix = F.substring_index(path_col, "/file_id=", -1)
    return F.substring_index(path_suffix, "/", 1).cast("bigint")


def _read_lines(reader, path: str) -> DataFrame:
    text_df = reader.option("recursiveFileLookup", True).text(path)
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("line_text"),
    )
