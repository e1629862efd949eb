"""Strict CSV line parsing: field splitting, casting and type inference.

Spark's built-in casts trim whitespace and accept values such as 'NaN' or '1d', which would let
malformed records through, so a field must fully match its type's regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered narrowest to widest: a value valid for one type is valid for all later ones.
TYPES = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# After a comma, capture a quoted field, the text after an unclosed quote, or up to the next comma.
_FIELD_PATTERN = r',"?((?<=")(?:[^"]++|"")*+(?="?\z|",)|(?<=,)[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into an array of untrimmed fields, removing their enclosing quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))


def cast_field(text: Column, type_name: str) -> Column:
    """Cast a field to one of `TYPES`, returning null if it is empty or invalid for that type."""
    if type_name == "string":
        return F.when(text != "", F.replace(text, F.lit('""'), F.lit('"')))
    pattern = _DECIMAL_PATTERN if type_name == "double" else _INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def infer_type_rank(text: Column) -> Column:
    """Return the index in `TYPES` of the narrowest valid type, or null for an empty field."""
    int_rank = TYPES.index("int")
    double_rank = TYPES.index("double")
    string_rank = TYPES.index("string")
    narrowest_numeric_rank = F.coalesce(
        *(
            F.when(text.try_cast(TYPES[rank]).isNotNull(), rank)
            for rank in range(int_rank, double_rank)
        ),
        F.lit(double_rank),
    )
    return (
        F.when(text.rlike(_INTEGER_PATTERN), narrowest_numeric_rank)
        .when(text.rlike(_DECIMAL_PATTERN), double_rank)
        .when(text != "", string_rank)
    )
