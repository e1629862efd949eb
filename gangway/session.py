"""Spark session setup and job utilities, including shared scratch space and bounded collects."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Boosting starts thousands of small jobs, and each broadcast allocates a block of this size.
    "spark.broadcast.blockSize": "256k",
    # Capturing the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Default limits on data collected or sent to every task; a session config of the same name
# overrides each. Exceeding a limit raises an error instead of truncating the result.
LIMITS = {
    # Each label adds a feature vector dimension. Use `frequency_index` for higher cardinalities.
    "spark.gangway.maxLabels": 100_000,
    # Number of weights and tree nodes that one job sends to every task, at about 40 bytes each.
    "spark.gangway.maxShippedSize": 10_000_000,
    "spark.gangway.maxLoadedVersions": 1_000,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("gangway")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit(name: str) -> int:
    """Return a limit from the active session's config, falling back to its default in `LIMITS`."""
    return int(SparkSession.active().conf.get(name, str(LIMITS[name])))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Passing it explicitly stops adaptive execution from coalescing small but expensive partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a folder that goes on exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="gangway-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage without creating it."""
    return f"{get_shared_root(spark)}/gangway/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that executor loss cannot change its rows."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core before expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect `df` as an Arrow table, raising instead of truncating if it exceeds `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"more than {max_rows:,} {description}")
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], T]],
    parallelism: int | None = None,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    pool = ThreadPoolExecutor(parallelism or len(actions))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
