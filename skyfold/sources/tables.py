"""Access to the landing tables.

Each table is a Parquet dataset named after the table inside a base folder
(``<base>/<name>.parquet``). Reading is lazy: operators select only the
columns they use, so the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("ontime_lines", "flight_legs", "tickets", "fuel_prices", "airport_stats", "carrier_filings", "delay_archive")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than the cluster has.

    Large inputs already arrive in many splits and pass through unchanged; a
    small input stored as one row group would otherwise run CPU-heavy per-row
    work (regex validation) in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
