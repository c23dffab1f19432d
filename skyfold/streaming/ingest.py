"""Streaming ingestion of on-time files: typed records, quarantine, error counts, dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from skyfold.plans.commits import CommitLog
from skyfold.sources.ontime import line_errors, parse_lines
from skyfold.streaming.common import RevisionLog, read_landing, run, state_settings

LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("received_at", TimestampNTZType()),
    StructField("line", StringType()),
])


def ingest_lines(spark: SparkSession, landing_dir: str, records_dir: str, quarantine_dir: str,
                 checkpoint_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Parse landing lines into the typed records table and quarantine the bad ones.

    Two queries share the source: valid lines are appended to ``records_dir``,
    and every error of the other lines to ``quarantine_dir``. Both use the file
    sink, so a restart after a stop neither loses nor repeats a line. Returns
    the records table.
    """
    lines = read_landing(spark, landing_dir, LINE_SCHEMA, max_files_per_trigger)
    records = parse_lines(lines)
    errors = line_errors(lines, keep=("line_id", "file_name", "line"))
    run(records.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/records")
        .option("path", records_dir).outputMode("append"),
        errors.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .option("path", quarantine_dir).outputMode("append"))
    return spark.read.parquet(records_dir)


def stream_error_counts(spark: SparkSession, landing_dir: str, counts_root: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    """Running error counts per message: error rows and distinct lines.

    A line's errors all arrive with the line, so the counts of each micro-batch (rows,
    and distinct lines within the batch) add up to the totals. Each micro-batch publishes
    its own counts, one row per message, without reading earlier ones; a replayed
    micro-batch is skipped, so a restart never counts a file twice.
    """
    lines = read_landing(spark, landing_dir, LINE_SCHEMA, max_files_per_trigger)
    errors = line_errors(lines, keep=("line_id",))
    log = CommitLog(spark, counts_root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        per_line = batch.groupBy("error", "line_id").agg(F.count(F.lit(1)).alias("_n"))
        log.write_unit(f"{batch_id:020d}", per_line.groupBy("error").agg(
            F.sum("_n").alias("error_rows"), F.count(F.lit(1)).alias("lines")).coalesce(1))

    with state_settings(spark):
        run(errors.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish))
    counts = log.read_units()
    return counts and counts.groupBy("error").agg(F.sum("error_rows").alias("error_rows"), F.sum("lines").alias("lines"))


def stream_dedupe_lines(spark: SparkSession, landing_dir: str, out_root: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    """The first delivery of every distinct line text.

    The streaming aggregation keeps, per text, the earliest (received_at,
    line_id) seen so far in its state store, which survives restarts through the
    checkpoint. Each micro-batch appends the texts it touched; the earliest
    delivery is the smallest revision, so replays and arrival order cannot
    change the result.
    """
    lines = read_landing(spark, landing_dir, LINE_SCHEMA, max_files_per_trigger)
    first = lines.groupBy("line").agg(F.min(F.struct("received_at", "line_id", "file_name")).alias("first"))
    log = RevisionLog(spark, out_root, ["line"])
    with state_settings(spark, on_disk=True):
        run(first.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
            .foreachBatch(log.sink(lambda batch, _: batch)))
    revisions = log.log.read_units()
    earliest = revisions.groupBy("line").agg(F.min("first").alias("first"))
    return earliest.select(F.col("first.line_id").alias("line_id"), F.col("first.file_name").alias("file_name"),
                           "line")
