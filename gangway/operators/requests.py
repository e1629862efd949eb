"""Validate JSON scoring requests in batch and streaming DataFrames.

A request format maps each field name in the JSON `body` to 'int', 'double' or 'string'. All
fields are required, and each output column is the lowercased field name.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.functions.json_fields import (
    extract_object_fields,
    parse_with_sentinels,
    extract_simple_values,
    get_typed_field,
)
from gangway.functions.values import all_of, evaluate_once

RequestFormat = Mapping[str, str]

# Request schema for the scoring endpoint.
PASSENGER_REQUEST: RequestFormat = {
    "Pclass": "int",
    "Sex": "string",
    "Age": "double",
    "SibSp": "int",
    "Parch": "int",
    "Fare": "double",
    "Embarked": "string",
}


def parse_requests(
    requests_df: DataFrame, fields: RequestFormat = PASSENGER_REQUEST
) -> DataFrame:
    """Add `is_valid` and a typed column per field; the fields of invalid requests are all null."""
    typed = F.col("typed")
    is_valid = all_of(typed[name].isNotNull() for name in fields)
    values = [
        F.when(F.col("is_valid"), typed[name]).alias(name.lower()) for name in fields
    ]
    return (
        _parse_bodies(requests_df, fields)
        .withColumn("is_valid", is_valid)
        .select(*requests_df.columns, "is_valid", *values)
    )


def get_valid_requests(
    requests_df: DataFrame, fields: RequestFormat = PASSENGER_REQUEST
) -> DataFrame:
    """Return the valid requests, with `body` replaced by typed columns."""
    return (
        parse_requests(requests_df, fields).filter("is_valid").drop("body", "is_valid")
    )


def get_distinct_valid_requests(
    requests_df: DataFrame,
    columns: Sequence[str],
    fields: RequestFormat = PASSENGER_REQUEST,
) -> DataFrame:
    """Return the deduplicated `request_id` and `columns` of valid requests in a batch DataFrame.

    Bodies are parsed and dropped before the shuffle, and duplicates are removed map-side first.
    """
    return (
        get_valid_requests(requests_df, fields)
        .select("request_id", *columns)
        .distinct()
    )


def find_field_errors(
    requests_df: DataFrame, fields: RequestFormat = PASSENGER_REQUEST
) -> DataFrame:
    """Return one row per validation error, with `field_name` and `fault`; none for valid requests.

    A field is 'missing' if absent or null, and 'wrong_type' if otherwise invalid. A body that is
    not a JSON object produces a single 'not_object' error with the field name 'body'.
    """
    raw, typed = F.col("sent"), F.col("typed")

    def build_error(name, error_type):
        return F.struct(F.lit(name).alias("field_name"), error_type.alias("fault"))

    field_errors = [
        build_error(
            name,
            F.when(raw[name].isNull(), "missing").when(
                typed[name].isNull(), "wrong_type"
            ),
        )
        for name in fields
    ]
    body_errors = F.when(
        raw.isNull(), F.array(build_error("body", F.lit("not_object")))
    )
    return (
        _parse_bodies(requests_df, fields)
        .filter(~all_of(typed[name].isNotNull() for name in fields))
        .select(
            *requests_df.columns,
            F.inline(body_errors.otherwise(F.array(*field_errors)))
        )
        .filter(F.col("fault").isNotNull())
    )


def _parse_bodies(requests_df: DataFrame, fields: RequestFormat) -> DataFrame:
    """Add two structs: `typed` field values and, for bodies off the fast path, raw `sent` text."""
    body = F.col("body")
    parts = F.col("parts")
    names = list(fields)
    is_simple = parts[0] == "{"
    fast_path = (
        parts[i].cast(fields[name]).alias(name) for i, name in enumerate(names, start=1)
    )
    fallback = (
        get_typed_field(body, F.col("sent"), name, fields[name]).alias(name)
        for name in names
    )
    typed = F.when(is_simple, F.struct(*fast_path)).otherwise(F.struct(*fallback))
    return (
        requests_df.withColumn("parts", extract_simple_values(body, fields))
        .withColumn("parsed", F.when(~is_simple, parse_with_sentinels(body, names)))
        .withColumn("sent", extract_object_fields(body, F.col("parsed"), names))
        .withColumn("typed", typed)
        .select(
            *requests_df.columns, "sent", evaluate_once(F.col("typed")).alias("typed")
        )
    )
