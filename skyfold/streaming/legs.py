"""Streaming over the operations feed: watermarked daily counts and fuel cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import fuel
from skyfold.streaming.common import RevisionLog, read_landing, run, state_settings


def stream_daily_counts(spark: SparkSession, landing_dir: str, schema, out_dir: str, checkpoint_dir: str,
                        lateness: str = "7 days", max_files_per_trigger: int | None = 1) -> DataFrame:
    """Final per-origin daily leg counts, emitted once the lateness bound has passed.

    Event time is the flight date. The watermark trails the latest flight date
    seen by ``lateness``; a day's count is appended once the watermark passes
    the end of that day, and reports of days already behind the watermark are
    dropped. Output columns: origin, day, legs.
    """
    legs = read_landing(spark, landing_dir, schema, max_files_per_trigger)
    counts = (
        legs.withColumn("event_time", F.col("flight_date").cast("timestamp"))
        .withWatermark("event_time", lateness)
        .groupBy("origin", F.window("event_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("legs"))
        .select("origin", F.to_date(F.col("w.start")).alias("day"), "legs")
    )
    with state_settings(spark):
        run(counts.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return spark.read.parquet(out_dir)


def stream_monthly_fuel_cost(spark: SparkSession, landing_dir: str, schema, prices: DataFrame, out_root: str,
                             checkpoint_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Each origin's monthly fuel cost, kept current while legs stream in.

    Monthly distance totals live in the streaming aggregation's state (update
    mode); each micro-batch prices the months it changed against the current
    price table (one row per calendar month, broadcast) and upserts them.
    """
    legs = read_landing(spark, landing_dir, schema, max_files_per_trigger)
    totals = fuel.monthly_distance(legs, ["origin"])
    current = fuel.latest_prices(prices).select("year", "month", "price")
    log = RevisionLog(spark, out_root, ["origin", "year", "month"])

    def price(batch: DataFrame, _: int) -> DataFrame:
        return batch.join(F.broadcast(current), ["year", "month"], "inner").select(
            "origin", "year", "month", "total_distance", "price",
            (F.col("total_distance") * F.col("price")).alias("cost"))

    with state_settings(spark):
        run(totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
            .foreachBatch(log.sink(price)))
    return log.current()
