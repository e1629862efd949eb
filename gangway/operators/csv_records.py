"""Parse raw CSV lines into typed records, for batch and streaming DataFrames.

Every function expects a `line_text` column. Validating line by line preserves the raw text of
malformed records for quarantine and stops an unclosed quote from consuming subsequent records.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.functions.csv_fields import (
    TYPES,
    split_fields,
    infer_type_rank,
    cast_field,
)
from gangway.functions.values import literal_array, evaluate_once


class CsvField(NamedTuple):
    heading: str
    column: str
    type_name: str


@dataclass(frozen=True)
class CsvSchema:
    """The declared schema of a CSV file: its header line and ordered fields."""

    header: str
    fields: tuple[CsvField, ...]

    @classmethod
    def of(cls, *fields: tuple[str, str, str]) -> "CsvSchema":
        """Build a schema with an unquoted header from (heading, column name, type) tuples."""
        csv_fields = tuple(CsvField(*field) for field in fields)
        return cls(",".join(field.heading for field in csv_fields), csv_fields)

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]


def validate_records(lines_df: DataFrame, schema: CsvSchema) -> DataFrame:
    """Parse and validate each record, skipping header and blank lines wherever they appear.

    Adds `record`, a struct of the typed fields, and `field_count`. For malformed records, `reason`
    is either 'field_count' or 'bad_value', the latter with the first invalid field's heading in
    `bad_column`. For valid records both are null, as is `line_text`, which is no longer needed.
    """
    raw_values = [F.get("fields", position) for position in range(len(schema.fields))]
    field_count_matches = F.size("fields") == len(schema.fields)
    typed_values = [
        cast_field(raw_value, field.type_name).alias(field.column)
        for raw_value, field in zip(raw_values, schema.fields)
    ]
    cast_failures = [
        F.when(
            (raw_value != "") & F.col("record")[field.column].isNull(), field.heading
        )
        for raw_value, field in zip(raw_values, schema.fields)
        if field.type_name != "string"
    ]
    bad_column = F.when(
        field_count_matches, F.coalesce(*cast_failures, F.lit(None).cast("string"))
    )
    reason = F.when(~field_count_matches, "field_count").when(
        F.col("bad_column").isNotNull(), "bad_value"
    )
    return (
        _split_records(lines_df, schema)
        .select(
            "*",
            evaluate_once(F.when(field_count_matches, F.struct(*typed_values))).alias(
                "record"
            ),
        )
        .select("*", evaluate_once(bad_column).alias("bad_column"))
        .withColumns({"field_count": F.size("fields"), "reason": reason})
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
        .select(*lines_df.columns, "record", "field_count", "reason", "bad_column")
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed fields of the records that passed `validate_records`."""
    return validated_df.filter(F.col("reason").isNull()).select("record.*")


def get_malformed_records(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed `validate_records`, with their failure reasons."""
    return validated_df.filter(F.col("reason").isNotNull()).drop("record")


def infer_types(
    lines_df: DataFrame, schema: CsvSchema, by: Sequence[str] = ()
) -> DataFrame:
    """Infer the narrowest type that fits every non-empty value, per group and column.

    Uses all records with the expected field count, regardless of the types declared in `schema`.
    Columns with no values default to string.
    """
    headings = literal_array([field.heading for field in schema.fields], "string")
    max_type_rank = F.coalesce(
        F.max(infer_type_rank(F.col("text"))), F.lit(TYPES.index("string"))
    )
    return (
        _split_records(lines_df, schema)
        .filter(F.size("fields") == len(schema.fields))
        .select(*by, F.posexplode("fields").alias("position", "text"))
        .groupBy(*by, "position")
        .agg(
            headings[F.col("position")].alias("column_name"),
            literal_array(TYPES, "string")[max_type_rank].alias("inferred_type"),
            F.count_if(F.col("text") != "").alias("value_count"),
            F.count_if(F.col("text") == "").alias("empty_count"),
        )
        .drop("position")
    )


def _split_records(lines_df: DataFrame, schema: CsvSchema) -> DataFrame:
    """Drop header and blank lines, and split the rest into a `fields` array of strings."""
    line = F.col("line_text")
    records_df = lines_df.filter((line != schema.header) & (F.trim(line) != ""))
    return records_df.select("*", evaluate_once(split_fields(line)).alias("fields"))
