"""Durable, exactly-once outputs on plain Parquet folders.

Spark's file writers make one write job atomic at the folder level (files
appear when the job commits), but a job that is stopped and restarted needs to
know which units of work already committed. Each unit (a ticket batch, a
stream micro-batch ...) is written into a fresh, never reused folder, and then
published by atomically creating a small marker file named after the unit.
A unit whose marker exists is never written again; folders without a marker
are leftovers of an interrupted attempt and are never read.

Files are handled through Hadoop's FileSystem API, so the same code runs on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

PUBLISHERS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class CommitLog:
    """Markers ``<root>/_commits/<unit>`` that publish data folders under ``<root>/data``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, unit: str) -> str:
        return f"{self.root}/_commits/{unit}"

    def committed(self) -> dict[str, dict]:
        """Published units and their marker payloads, by unit name."""
        fs, path, jvm = _fs(self.spark, f"{self.root}/_commits")
        if not fs.exists(path):
            return {}
        out = {}
        buffered, characters = jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith(".") or name.startswith("_"):
                continue
            stream = fs.open(status.getPath())
            try:
                out[name] = json.loads(buffered(characters(stream, "UTF-8")).readLine())
            finally:
                stream.close()
        return out

    def is_committed(self, unit: str) -> bool:
        fs, path, _ = _fs(self.spark, self._marker(unit))
        return fs.exists(path)

    def new_data_dir(self, unit: str) -> str:
        return f"{self.root}/data/{unit}-{uuid.uuid4().hex[:12]}"

    def publish(self, unit: str, payload: dict) -> bool:
        """Create the marker for ``unit``; False if another attempt already did."""
        fs, path, jvm = _fs(self.spark, self._marker(unit))
        draft = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_drafts/{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(payload).encode("utf-8")))
        finally:
            stream.close()
        # The marker appears whole or not at all; an existing one is never replaced.
        fs.mkdirs(path.getParent())
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
        try:
            files.rename(fs.makeQualified(draft), fs.makeQualified(path), options)
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                raise
            return False
        return True

    def publish_all(self, payloads: dict[str, dict]) -> None:
        """Publish many units side by side, each with a marker of its own, in no fixed order."""
        with ThreadPoolExecutor(PUBLISHERS) as pool:
            list(pool.map(self.publish, payloads, payloads.values()))

    def write_unit(self, unit: str, df: DataFrame, payload: dict | None = None) -> dict | None:
        """Write ``df`` for ``unit`` and publish it; returns the marker payload, or
        None when the unit was already published (its data is then left as is)."""
        if self.is_committed(unit):
            return None
        data_dir = self.new_data_dir(unit)
        df.write.parquet(data_dir)
        body = dict(payload or {})
        body["data"] = data_dir
        return body if self.publish(unit, body) else None

    def read_units(self, units: list[str] | None = None) -> DataFrame | None:
        """The published data of ``units`` (all when None) as one DataFrame."""
        done = self.committed()
        names = sorted(done) if units is None else [u for u in units if u in done]
        if not names:
            return None
        return self.spark.read.parquet(*[done[u]["data"] for u in names])


def write_fresh(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return the table read back from it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(df: DataFrame, path: str, name: str) -> DataFrame:
    """Write ``df`` to a new folder and let ``name`` in the session's catalog stand for it.

    The name is a view that is replaced in one step: readers see the old table or the
    new one, also in other sessions where the catalog is shared. Old folders stay.
    """
    spark = df.sparkSession
    write_fresh(df, path)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)
