"""Streaming fold of daily ticket batches into the airport statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators.passengers import airport_statistics_long
from skyfold.plans.statistics_store import StatisticsStore
from skyfold.streaming.common import read_landing, run


def stream_airport_statistics(spark: SparkSession, landing_dir: str, schema, stats: DataFrame, legs: DataFrame,
                              store_root: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = 1) -> DataFrame:
    """Fold ticket batches into a statistics store as they land.

    ``legs`` is read whole for attributing tickets to airports. The counters of
    each micro-batch are published under its id, whatever batch dates it holds; a
    replayed micro-batch finds itself published and is skipped.
    """
    tickets = read_landing(spark, landing_dir, schema, max_files_per_trigger)
    store = StatisticsStore(spark, store_root, stats)

    def fold(batch: DataFrame, batch_id: int) -> None:
        store.add(f"batch-{batch_id:020d}", airport_statistics_long(batch, legs))

    run(tickets.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(fold))
    return store.table()
