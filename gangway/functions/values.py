"""Column expression helpers shared across operators."""

import json
import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(column: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    value = F.col(column).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(value) < math.inf, value)


def finite_mean(column: str) -> Column:
    """Aggregate a column to the mean of its finite values, or 0 if there are none."""
    return F.coalesce(F.avg(finite_or_null(column)), F.lit(0.0))


def as_category(column: str) -> Column:
    """Cast to string so categories compare and sort as exact text, regardless of column type."""
    return F.col(column).cast("string")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array as one literal; `lit(list)` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def sql_double(value: float) -> str:
    """Format a number as a SQL double expression that round-trips exactly."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive projected expression so that it is evaluated once per row.

    Catalyst inlines a projected expression into every filter it pushes down. Wrapping it in a
    generator that yields exactly one row blocks that predicate pushdown.
    """
    return F.explode(F.array(expression))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour; `date_trunc` would apply the session time zone."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
