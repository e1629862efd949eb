"""Tests that document offsets and token counts are independent of block boundaries."""

import numpy as np
import pytest

from gangway.llm.raw_files import list_files
from gangway.llm.token_counts import count_tokens
from gangway.session import create_local_df
from tests.llm.corpus import with_clashing_columns

END_TOKEN_ID = 0x0101


def collect_token_counts(files_df, **options) -> list[tuple]:
    rows = count_tokens(files_df, END_TOKEN_ID, **options).collect()
    return sorted((row.path.rpartition("/")[2], *row[1:]) for row in rows)


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 64), ("<i4", 2**22)]
)
def test_document_lengths_round_trip(
    spark, many_partitions, tmp_path, dtype, block_tokens
):
    """Separator bytes that span adjacent tokens must not be treated as a separator."""
    lengths_by_file = {"a.bin": [0, 0, 6, 7, 200, 1, 0, 13], "b.bin": [63, 64, 3]}
    expected = []
    for name, doc_lengths in lengths_by_file.items():
        tokens = []
        for doc_index, length in enumerate(doc_lengths):
            expected.append((name, doc_index, len(tokens), length, True))
            tokens += [*np.resize([0x0100, 0x0001], length), END_TOKEN_ID]
        np.array(tokens, dtype).tofile(tmp_path / name)
    files_df = list_files(spark, str(tmp_path))
    assert (
        collect_token_counts(files_df, dtype=dtype, block_tokens=block_tokens)
        == expected
    )


def test_handles_truncated_empty_and_duplicate_files(spark, tmp_path):
    (tmp_path / "cut off%").write_bytes(
        np.array([5, END_TOKEN_ID, 6, 7, 8], "<u2").tobytes() + b"\x01"
    )
    (tmp_path / "endless").write_bytes(bytes(10))
    (tmp_path / "empty").touch()
    files_df = list_files(spark, str(tmp_path))
    invalid_df = create_local_df(
        spark, [(None, 8), ("nowhere", None)], "path string, length bigint"
    )
    assert collect_token_counts(
        with_clashing_columns(files_df.union(files_df).union(invalid_df)),
        block_tokens=2,
    ) == [
        ("cut%20off%25", 0, 0, 1, True),
        ("cut%20off%25", 1, 2, 3, False),
        ("endless", 0, 0, 5, False),
    ]
    assert collect_token_counts(files_df.limit(0)) == []


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="no value of uint16"):
        count_tokens(list_files(spark, str(tmp_path)), 100_000)
