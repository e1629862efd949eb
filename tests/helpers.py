"""Test helpers to build a labelled table, run SQL in DuckDB and compare results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gangway.roles import Roles

SIMPLE_ROLES = Roles(key=("id",), label="y", categorical=("kind",), numeric=("x",))


def make_simple_table(spark, num_rows: int, kinds: int = 3):
    return spark.range(num_rows, numPartitions=3).selectExpr(
        "id",
        f"pmod(hash(id, 1), {kinds}) AS kind",
        "pmod(hash(id, 2), 12) * 1.5D AS x",
        "int(pmod(hash(id, 3), 40) < x + 9 * (kind % 3)) AS y",
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert left.keys() == right.keys()
        assert all(
            _is_close(left[name], right[name]) for name in left
        ), f"{left} != {right}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype):
        return (
            f"list of {format_type(dtype.value_type)}"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(row: dict) -> tuple[str, str]:
    values = [row[name] for name in sorted(row)]
    exact = [value for value in values if not isinstance(value, (float, list))]
    return repr(exact), repr(
        [f"{value + 0.0:.6g}" for value in values if isinstance(value, float)]
    )


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
