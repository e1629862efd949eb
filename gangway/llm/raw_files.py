"""List large binary files with Spark and read them in chunks inside tasks.

Spark's binaryFile source loads a whole file into one row, so tasks open files through Arrow's
file systems instead. These support local and mounted directories, HDFS, S3, GCS and Azure.
"""

import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` (as a URI) and `length` of each non-empty file in a directory or glob."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(F.col("_metadata.file_path").alias("path"), "length")


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_uri(uri)
    return file_system.open_input_file(path)
