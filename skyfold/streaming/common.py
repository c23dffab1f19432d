"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyfold.plans.commits import CommitLog

BATCH_COLUMN = "_batch_id"
PARTITIONS = "spark.sql.shuffle.partitions"
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark looks each key up again before writing it, only to report the number of rows kept.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir`` (oldest first)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run(*writers, available_now: bool = True) -> list[StreamingQuery]:
    """Start stream writers side by side; with ``available_now`` wait until all have caught up."""
    queries = []
    try:
        for writer in writers:
            queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
        for query in queries if available_now else []:
            query.awaitTermination()
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


@contextmanager
def state_settings(spark: SparkSession, on_disk: bool = False) -> Iterator[None]:
    """How streams started inside keep their state: in at most one partition per core, ``on_disk`` if it grows for good.

    Each micro-batch opens and commits every partition of the state, however few rows
    it brings, so more partitions than cores only cost time. A checkpoint keeps the
    number it was started with.
    """
    cores = min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)
    settings = {PARTITIONS: str(cores)} | (ON_DISK if on_disk else {})
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class RevisionLog:
    """Per-micro-batch revisions of keyed rows; the newest revision of a key wins."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.keys = list(keys)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        self.log.write_unit(f"{batch_id:020d}", rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")))

    def sink(self, transform: Callable[[DataFrame, int], DataFrame]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function appending ``transform(batch, id)`` as revisions."""

        def write(batch: DataFrame, batch_id: int) -> None:
            if not self.log.is_committed(f"{batch_id:020d}"):
                self.append(batch_id, transform(batch, batch_id))

        return write

    def current(self) -> DataFrame | None:
        """The newest revision of every key."""
        revisions = self.log.read_units()
        if revisions is None:
            return None
        values = [c for c in revisions.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = revisions.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
        )
        return latest.select(*self.keys, "_row.*")
