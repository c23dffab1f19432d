"""Operating periods from a stream of leg reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators.periods import add_days, operating_days, operating_periods
from skyfold.operators.quality import LEG_IDENTITY_EXCLUDED
from skyfold.plans.commits import CommitLog
from skyfold.streaming.common import read_landing, run, state_settings


def stream_operating_periods(spark: SparkSession, landing_dir: str, schema, out_root: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = 1) -> DataFrame:
    """Keep each flight number's days of operation while reports stream in, and return its periods.

    The stream remembers the legs it has seen, so a leg that is reported again counts once,
    however late. Each micro-batch publishes what its new legs add to their days; a
    replayed one is skipped. Periods are drawn from all days, so a late leg joins two of them.
    """
    legs = read_landing(spark, landing_dir, schema, max_files_per_trigger)
    new = legs.dropDuplicates([c for c in legs.columns if c not in LEG_IDENTITY_EXCLUDED])
    log = CommitLog(spark, out_root)
    with state_settings(spark, on_disk=True):
        run(new.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
            lambda batch, number: log.write_unit(f"{number:020d}", operating_days(batch))))
    return operating_periods(add_days(log.read_units()))
