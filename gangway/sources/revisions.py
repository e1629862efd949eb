"""Versioned Parquet tables with idempotent writes, for writers that may fail and retry.

A revision is a `revision=<number>` folder and is committed once Spark writes its `_SUCCESS` marker.
Writing the same revision again overwrites it, so a retried micro-batch adds no duplicates and
partial writes are never read. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gangway.sources.files import find_paths, make_folder

SNAPSHOT_INTERVAL = 32


class _VersionedTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def write(self, df: DataFrame, revision: int) -> None:
        (
            df.write.mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(self._path(revision))
        )

    def read_revision(self, revision: int) -> DataFrame:
        return self._read([revision]).drop("revision")

    def last_revision(self) -> int | None:
        return max(self._newest_first(), default=None)

    def _newest_first(self, as_of: int | None = None) -> list[int]:
        """List the committed revisions up to and including `as_of`, in descending order."""
        success_markers = find_paths(self.spark, self.folder, "revision=*/_SUCCESS")
        revisions = (
            int(marker.split("/")[-2].removeprefix("revision="))
            for marker in success_markers
        )
        return sorted(
            (rev for rev in revisions if as_of is None or rev <= as_of), reverse=True
        )

    def _read(self, revisions: Sequence[int], **options: bool) -> DataFrame:
        if not revisions:
            raise FileNotFoundError(f"nothing has been written to {self.folder} yet")
        reader = self.spark.read.options(basePath=self.folder, **options)
        return reader.parquet(*map(self._path, revisions))

    def _path(self, revision: int) -> str:
        return f"{self.folder}/revision={revision}"


class AppendTable(_VersionedTable):
    """An append-only table containing the union of all its revisions."""

    def read(self, merge_schemas: bool = False) -> DataFrame:
        """Read all rows. With `merge_schemas`, include columns present in only some revisions."""
        return self._read(self._newest_first(), mergeSchema=merge_schemas).drop(
            "revision"
        )


class UpsertTable(_VersionedTable):
    """A merge-on-read table in which a row replaces earlier revisions' rows with the same key.

    An upsert writes only the changed rows, so its cost is independent of table size. Every
    `snapshot_every`-th revision is a full snapshot instead, which bounds the number of revisions
    a reader merges. Revisions older than the last two snapshots are never read again; a writer
    deletes only those it created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        super().__init__(spark, folder)
        self.key = key
        self.snapshot_every = snapshot_every
        self._removers: dict[int, Callable[[], object]] = {}

    def write(self, df: DataFrame, revision: int) -> None:
        """Upsert `df`, which must contain at most one row per key."""
        if revision % self.snapshot_every == 0 and (
            previous_revisions := self._live(revision - 1)
        ):
            updates_df = df.withColumn("revision", F.lit(revision))
            df = self._latest(updates_df.unionByName(self._read(previous_revisions)))
        self._removers.setdefault(
            revision, make_folder(self.spark, self._path(revision))
        )
        super().write(df, revision)
        retention_cutoff = (revision // self.snapshot_every - 1) * self.snapshot_every
        for expired_revision in [
            rev for rev in self._removers if rev < retention_cutoff
        ]:
            self._removers.pop(expired_revision)()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the latest row for each key, up to and including revision `as_of`."""
        return self._latest(self._read(self._live(as_of)))

    def _live(self, as_of: int | None) -> list[int]:
        live_revisions = []
        for revision in self._newest_first(as_of):
            live_revisions.append(revision)
            if revision % self.snapshot_every == 0:
                break
        return live_revisions

    def _latest(self, df: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("revision"))
        )
        return (
            df.withColumn("revision", row_num)
            .filter(F.col("revision") == 1)
            .drop("revision")
        )
