"""Compute document lengths in unindexed flat token files delimited by an end-of-document id.

Files are split into fixed-size blocks, regardless of file or document length, and each task scans
its blocks for the separator. A prefix scan over one row per block then gives each block the number
of preceding documents and the end offset of the last one, to resolve documents that span blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gangway.llm.frames import stored
from gangway.llm.raw_files import open_file
from gangway.session import get_shuffle_partitions

_BLOCK_SCAN_SCHEMA = "path string, first bigint, documents int, last_end bigint, is_open boolean, ends array<bigint>"
_BLOCKS_PER_TASK = 16


def count_tokens(
    files: DataFrame, separator: int, *, dtype: str = "<u2", block_tokens: int = 2**22
) -> DataFrame:
    """Return one row per document in `files`, the output of `raw_files.list_files`.

    The columns are `path`, `doc_no` (zero-based per file), `start` (a token offset), `n_tokens`
    (excluding the separator) and `terminated`. Consecutive separators delimit an empty document.
    Tokens after a file's last separator form an unterminated document. Trailing bytes too short for
    a `dtype` token are ignored, as are empty files and rows with a null path or length. Files are
    deduplicated by path.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"{separator} is no value of {token_dtype}")

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            yield _scan_block(
                **block, size=block_tokens, token=token_dtype, separator=separator
            )

    sizes = files.groupBy("path").agg(
        F.expr(f"max(length) div {token_dtype.itemsize}").alias("total")
    )
    sizes = sizes.filter("path IS NOT NULL AND total > 0")
    block_starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("total") - 1, F.lit(block_tokens)
    )
    blocks = sizes.withColumn("first", F.explode(block_starts))
    num_partitions = max(
        get_shuffle_partitions(files), blocks.count() // _BLOCKS_PER_TASK
    )
    scanned = stored(
        blocks.repartition(num_partitions, "path", "first").mapInArrow(
            scan_blocks, _BLOCK_SCAN_SCHEMA
        )
    )

    preceding = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = scanned.select(
        "path",
        "first",
        F.coalesce(F.sum("documents").over(preceding), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding), F.lit(-1)).alias("end_before"),
    )

    def build_document(end, index):
        start = F.coalesce(F.get("ends", index - 1), "end_before") + 1
        is_unterminated = F.col("is_open") & (index == F.col("documents") - 1)
        return F.struct(
            (F.col("documents_before") + index).alias("doc_no"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (~is_unterminated).alias("terminated"),
        )

    joined = scanned.join(prefix_stats, ["path", "first"])
    return joined.select("path", F.inline(F.transform("ends", build_document)))


def _scan_block(
    path: str, total: int, first: int, size: int, token: np.dtype, separator: int
) -> pa.RecordBatch:
    """Find the document end offsets in one block. An unterminated document ends at EOF."""
    size = min(size, total - first)
    with open_file(path) as file:
        content = file.read_at(size * token.itemsize, first * token.itemsize)
    if len(content) < size * token.itemsize:
        raise OSError(f"{path} is shorter than when it was listed")
    tokens = np.frombuffer(content, token)
    ends = first + np.flatnonzero(tokens == separator)
    is_unterminated = bool(first + size == total and tokens[-1] != separator)
    if is_unterminated:
        ends = np.append(ends, total)
    return pa.record_batch(
        {
            "path": [path],
            "first": [first],
            "documents": pa.array([len(ends)], pa.int32()),
            "last_end": [ends.max(initial=-1)],
            "is_open": [is_unterminated],
            "ends": pa.array([ends], pa.list_(pa.int64())),
        }
    )
