"""Small-file I/O and directory listing on the file system Spark is configured to use."""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.session import new_scratch_path

_GLOB_METACHARACTER = r"[\[\]{}*?\\]"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` matching a glob pattern, fetched from the JVM in one call."""
    escaped_folder = re.sub(_GLOB_METACHARACTER, r"\\\g<0>", folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    hadoop_util = spark._jvm.org.apache.spark.deploy.SparkHadoopUtil.get()
    return hadoop_util.globPath(fs, hadoop_path).mkString("\n").splitlines()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document to a single file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by `write_json`, or return None if it is missing or truncated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a fingerprint for detecting added, removed or rewritten data files under `path`.

    Spark hashes the file paths, sizes and modification times without reading the contents.
    """
    if not exists(spark, path):
        return None
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*_list_files(spark, path).agg(F.count("*"), digest).first())


def check_streamable(spark: SparkSession, path: str) -> None:
    """Raise ValueError if any file path contains glob metacharacters.

    Each such file makes Spark's file source re-read the other files in the same micro-batch.
    """
    paths_df = _list_files(spark, path).select("path")
    if invalid_file := paths_df.filter(
        F.col("path").rlike(_GLOB_METACHARACTER)
    ).first():
        raise ValueError(
            f"rename {invalid_file.path}: streamed paths cannot hold []{{}}*? or \\"
        )


def make_folder(spark: SparkSession, folder: str) -> Callable[[], object]:
    """Create a folder and return a callback that deletes it, or a no-op if it already existed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        return lambda: None
    fs.mkdirs(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder in shared storage and delete it on exit."""
    folder = new_scratch_path(spark, purpose)
    cleanup = make_folder(spark, folder)
    try:
        yield folder
    finally:
        cleanup()


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
