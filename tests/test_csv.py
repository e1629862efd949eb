"""Tests for reading CSV lines and files. All malformed lines are synthetic."""

import csv
import io
import random

import pytest

from gangway.operators.csv_records import (
    CsvSchema,
    validate_records,
    get_malformed_records,
    get_valid_records,
)
from gangway.session import create_local_df
from gangway.sources.csv_files import (
    infer_csv_schema,
    read_csv_files,
    restore_csv_files,
)
from gangway.sources.tables import read_table
from tests.helpers import collect_rows, read_table_rows

STRING_SCHEMA = CsvSchema.of(
    ("A", "a", "string"), ("B", "b", "string"), ("C", "c", "string")
)
MIXED_SCHEMA = CsvSchema.of(
    ("N", "n", "int"), ("X", "x", "double"), ("T", "t", "string")
)


def validate_lines(spark, lines, schema):
    return collect_rows(
        validate_records(create_local_df(spark, zip(lines), "line_text string"), schema)
    )


def test_complete_and_truncated_lines_parse_like_stdlib_csv(spark):
    rng, lines = random.Random(3), []
    for _ in range(600):
        fields = [
            "".join(rng.choices('a,"" \\é', k=rng.randrange(5))) for _ in range(3)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        line = buffer.getvalue()
        lines += [line[:end] for end in range(1, len(line) + 1) if line[:end].strip()]

    for line, row in zip(
        lines, validate_lines(spark, lines, STRING_SCHEMA), strict=True
    ):
        (expected,) = csv.reader([line])
        assert row["field_count"] == len(expected), line
        if len(expected) == 3:
            assert list(row["record"].values()) == [
                text or None for text in expected
            ], line


@pytest.mark.parametrize(
    "lines, bad_column",
    [
        (["1,2.5,a", "+1,-.5e3,", '"1","5.",""', ",,", "-2147483648,1E+2, "], None),
        (["1.0,1,a", " 1,1,a", "2147483648,1,a", "١,x,a", "1L,1,a"], "N"),
        (["1,NaN,a", "1,Infinity,a", "1,1d,a", "1,1 ,a", "1,.,a", "1,0x1p3,a"], "X"),
    ],
)
def test_type_validation_is_strict(spark, lines, bad_column):
    assert [
        row["bad_column"] for row in validate_lines(spark, lines, MIXED_SCHEMA)
    ] == [bad_column] * len(lines)


def test_long_field_is_not_truncated(spark):
    text = 'a "b", ' * 50_000
    (row,) = validate_lines(
        spark, ['1,2,"' + text.replace('"', '""') + '"'], MIXED_SCHEMA
    )
    assert row["record"] == {"n": 1, "x": 2.0, "t": text}


def test_preserves_text_after_closing_quote(spark):
    (row,) = validate_lines(spark, ['"a"b,c"d,e'], STRING_SCHEMA)
    assert row["record"] == {"a": '"a"b', "b": 'c"d', "c": "e"}


def test_schema_is_inferred_across_files(spark, tmp_path):
    (tmp_path / "one.csv").write_text('Id,Full Name,Fare,Note\n1,"Doe, J",3,\n')
    (tmp_path / "two.csv").write_text(
        "Id,Full Name,Fare,Note\r\n3000000000,7,2.5,\r\n4,cut\r\n"
    )
    schema = infer_csv_schema(spark, str(tmp_path))
    assert [field[1:] for field in schema.fields] == [
        ("Id", "bigint"),
        ("Full_Name", "string"),
        ("Fare", "double"),
        ("Note", "string"),
    ]
    validated_df = read_csv_files(spark, str(tmp_path), schema)
    assert sorted(get_valid_records(validated_df).collect()) == [
        (1, "Doe, J", 3.0, None),
        (3e9, "7", 2.5, None),
    ]
    (malformed,) = get_malformed_records(validated_df).collect()
    assert (malformed.line_text, malformed.reason) == ("4,cut", "field_count")
    assert malformed.source_file.endswith("two.csv")


def test_archived_lines_are_restored_in_order(
    spark, awkward_dir, tmp_path, many_partitions
):
    restore_csv_files(read_table(spark, awkward_dir, "manifest_lines"), str(tmp_path))
    archived = sorted(
        read_table_rows(awkward_dir, "manifest_lines"), key=lambda row: row["line_id"]
    )
    for file_id in {row["file_id"] for row in archived}:
        part_files = sorted(tmp_path.glob(f"file_id={file_id}/part-*"))
        expected = [row["line_text"] for row in archived if row["file_id"] == file_id]
        assert "".join(path.read_text() for path in part_files).splitlines() == expected
