"""One job per report: each takes a session and the folder holding the landing
tables (``<base_dir>/<table>.parquet``) and returns the report as a DataFrame.

Jobs whose output is a table other jobs build on (typed records, staging,
deduplicated legs, current fuel prices, quarantine, repaired legs, fitted
models, statistics snapshots) write it under a fresh folder of the session's
work root (see :mod:`skyfold.session`) and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import delays, dependencies, fuel, ghosts, legs as leg_ops, models, network, passengers, periods, quality, reconcile, rotations
from skyfold.plans.commits import publish_table, write_fresh
from skyfold.plans.statistics_store import fold_batches, statistics_history, upsert_newest_batch
from skyfold.session import new_run_dir
from skyfold.sources.ontime import line_errors, parse_lines, read_csv_files, staging_fields, scheduled_keys
from skyfold.sources.tables import read_table, spread

GHOST_WINDOW_SECONDS = 600
RECORDS_VIEW = "records"


def _legs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_legs")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "ontime_lines"))


def _tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tickets")


def _prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fuel_prices")


# --- on-time lines ---------------------------------------------------------

def read_flight_csv_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging table: every raw line split into 29 text fields, unvalidated."""
    staged = staging_fields(_lines(spark, base_dir))
    return write_fresh(staged, new_run_dir(spark, "staging"))


def parse_flight_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records from the valid on-time lines, written and registered as ``records``."""
    typed = parse_lines(_lines(spark, base_dir))
    table = write_fresh(typed, new_run_dir(spark, "records"))
    table.createOrReplaceTempView(RECORDS_VIEW)
    return spark.table(RECORDS_VIEW)


def load_ontime_files(spark: SparkSession, files_dir: str, name: str = "ontime_flights") -> DataFrame:
    """Typed records from all on-time CSV files below a folder, published for SQL as table ``name``.

    Loading again replaces what the name stands for, once the new table is complete.
    """
    records = parse_lines(read_csv_files(spark, files_dir), keep=())
    return publish_table(records, new_run_dir(spark, name), name)


def parse_flight_lines_signed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records accepting negative integers (early arrivals, ghost marker -1)."""
    return parse_lines(_lines(spark, base_dir), signed=True)


def flight_line_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every validation error of every on-time line."""
    return line_errors(_lines(spark, base_dir))


def error_counts_by_message(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.errors_by_message(_lines(spark, base_dir))


def error_counts_by_field(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.errors_by_field(line_errors(_lines(spark, base_dir), keep=("line_id",)))


def wrong_field_count_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.wrong_field_count_lines(_lines(spark, base_dir))


def duplicate_flight_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_lines(_lines(spark, base_dir))


def late_arriving_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    records = parse_lines(_lines(spark, base_dir), keep=("line_id", "file_name", "received_at"))
    return quality.late_arriving_lines(records)


def flight_records_join_lines_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled legs whose record count differs between the on-time files and the feed.

    Both sides are deduplicated first: resent lines and re-reported legs are
    deliveries of the same leg, not extra legs.
    """
    records = scheduled_keys(_lines(spark, base_dir))
    legs = quality.dedupe_legs(_legs(spark, base_dir))
    return reconcile.reconcile_sources(records, legs)


# --- flight legs -------------------------------------------------------------

def average_distance_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_ops.average_distance(_legs(spark, base_dir))


def cancellation_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_ops.cancellation_counts(_legs(spark, base_dir))


def delay_cause_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_ops.delay_cause_counts(_legs(spark, base_dir))


def average_delays_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_ops.route_delays(_legs(spark, base_dir))


def route_distance_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_ops.route_distance_conflicts(_legs(spark, base_dir))


def busiest_routes_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_ops.busiest_routes(_legs(spark, base_dir), k=20)


def longest_arrival_delays_per_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_ops.top_arrival_delays(_legs(spark, base_dir), k=3)


def destination_count_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_ops.destination_counts(_legs(spark, base_dir))


def approx_distinct_flight_numbers_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_ops.distinct_flight_numbers(_legs(spark, base_dir))


def approx_distance_quantiles_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_ops.distance_quantiles(_legs(spark, base_dir))


def approx_route_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_ops.route_heavy_hitters(_legs(spark, base_dir), share=0.01)


def dedupe_flight_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legs without re-reported copies, written as a table."""
    kept = quality.dedupe_legs(_legs(spark, base_dir))
    return write_fresh(kept, new_run_dir(spark, "legs_deduped"))


def late_reported_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_reported_legs(_legs(spark, base_dir), days=7)


def daily_rotation_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return rotations.rotation_paths(quality.dedupe_legs(_legs(spark, base_dir)))


def flight_departure_arrival_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return ghosts.with_departure_arrival(_legs(spark, base_dir)).select("leg_id", "departure_ts", "arrival_ts")


def ghost_rate_by_carrier_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_ops.ghost_rate(_legs(spark, base_dir))


def _repaired_legs(spark: SparkSession, base_dir: str, with_depth: bool = False) -> DataFrame:
    legs = ghosts.with_departure_arrival(_legs(spark, base_dir)).select(
        "leg_id", "flight_num", "departure_ts", "dep_time", "arr_time", "crs_dep_time", "crs_arr_time", "origin", "dest",
        F.coalesce(F.col("arr_time") == -1, F.lit(False)).alias("was_ghost"))
    return ghosts.repair_ghosts(legs, GHOST_WINDOW_SECONDS, id_col="leg_id", with_depth=with_depth,
                                save_as=new_run_dir(spark, "legs_by_day"))


def ghost_chain_depths(spark: SparkSession, base_dir: str) -> DataFrame:
    repaired = _repaired_legs(spark, base_dir, with_depth=True)
    return repaired.where(F.col("repaired")).select("leg_id", "flight_num", "depth")


def ghost_repair_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ghosts.repair_summary(_repaired_legs(spark, base_dir))


def repair_ghosts_from_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse lines keeping negative values, repair ghosts within 600 s, write the result."""
    records = parse_lines(_lines(spark, base_dir), signed=True)
    timed = ghosts.with_departure_arrival(records)
    repaired = ghosts.repair_ghosts(timed, GHOST_WINDOW_SECONDS, id_col="line_id", save_as=new_run_dir(spark, "records_by_day")).select(
        "line_id", "flight_num", "departure_ts", "arr_time", "crs_arr_time", "dest", "repaired"
    )
    return write_fresh(repaired, new_run_dir(spark, "records_repaired"))


# --- fuel --------------------------------------------------------------------

def latest_fuel_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current price per month after restatements, published for SQL as ``current_fuel_prices``."""
    current = fuel.latest_prices(_prices(spark, base_dir))
    return publish_table(current, new_run_dir(spark, "fuel_prices_current"), "current_fuel_prices")


def fuel_price_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return fuel.price_gaps(_prices(spark, base_dir))


def fuel_price_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    return fuel.price_restatements(_prices(spark, base_dir))


def monthly_fuel_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return fuel.fuel_cost(_legs(spark, base_dir), _prices(spark, base_dir))


def cheapest_fuel_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return fuel.cheapest_month(monthly_fuel_cost(spark, base_dir))


def min_fuel_cost_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    return fuel.min_cost_ranking(monthly_fuel_cost(spark, base_dir))


def annual_fuel_cost_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    return fuel.annual_cost(monthly_fuel_cost(spark, base_dir))


def fuel_cost_by_carrier_month(spark: SparkSession, base_dir: str) -> DataFrame:
    cost = fuel.fuel_cost(_legs(spark, base_dir), _prices(spark, base_dir), keys=("carrier",))
    return cost.select("carrier", "year", "month", "total_distance", "cost")


def unpriced_flight_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return fuel.unpriced_months(_legs(spark, base_dir), _prices(spark, base_dir))


def fuel_cost_at_known_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return fuel.cost_at_known_prices(_legs(spark, base_dir), _prices(spark, base_dir))


def cheapest_fuel_month_from_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw on-time lines and fuel prices: each origin's cheapest fuel month."""
    records = parse_lines(_lines(spark, base_dir))
    return fuel.cheapest_month(fuel.fuel_cost(records, _prices(spark, base_dir)))


# --- network and delays --------------------------------------------------------

def airport_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.pagerank(_legs(spark, base_dir))


def shared_flight_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight numbers common to every two airports, from summaries that are stored per airport and month."""
    summaries = write_fresh(network.flight_number_summaries(_legs(spark, base_dir)), new_run_dir(spark, "flight_number_summaries"))
    return network.shared_flight_numbers(summaries)


def earliest_arrivals_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.earliest_arrivals(_legs(spark, base_dir))


def route_delay_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return delays.route_delay_periods(read_table(spark, base_dir, "delay_archive"))


def adjusted_carrier_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    return delays.adjusted_delays(quality.dedupe_legs(_legs(spark, base_dir)))


def operating_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.operating_periods(periods.operating_days(quality.dedupe_legs(_legs(spark, base_dir))))


def route_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    return fuel.route_margins(_tickets(spark, base_dir), quality.dedupe_legs(_legs(spark, base_dir)), _prices(spark, base_dir))


def column_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the flight records that determine others in at least 99 of 100 legs."""
    legs = write_fresh(quality.dedupe_legs(_legs(spark, base_dir)).drop("leg_id", "delays", "reported_at"), new_run_dir(spark, "leg_columns"))
    return dependencies.dependencies(legs, legs.columns)


def consolidate_leg_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One agreed record per scheduled leg, published as ``leg_records``; contradictions also as ``leg_conflicts``."""
    records = parse_lines(_lines(spark, base_dir), signed=True, keep=("line_id", "received_at"))
    agreed = publish_table(reconcile.consolidate_legs(records, read_table(spark, base_dir, "carrier_filings")),
                           new_run_dir(spark, "leg_records"), "leg_records")
    publish_table(agreed.where(F.size("differing") > 0), new_run_dir(spark, "leg_conflicts"), "leg_conflicts")
    return agreed


# --- passengers --------------------------------------------------------------

def passenger_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return passengers.passenger_bands(_tickets(spark, base_dir))


def ticket_statistics_by_flight(spark: SparkSession, base_dir: str) -> DataFrame:
    return passengers.ticket_statistics(_tickets(spark, base_dir), ["flight_num"])


def statistics_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return passengers.ticket_statistics(_tickets(spark, base_dir), ["batch_date"])


def airport_passenger_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return passengers.airport_statistics(_tickets(spark, base_dir), _legs(spark, base_dir))


def merge_statistics_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    stored = read_table(spark, base_dir, "airport_stats").drop("as_of")
    return passengers.merge_statistics(stored, airport_passenger_statistics(spark, base_dir))


def network_statistics_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return passengers.network_totals(read_table(spark, base_dir, "airport_stats"))


def ticket_revenue_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    return passengers.revenue_by_origin(_tickets(spark, base_dir), _legs(spark, base_dir))


def unmatched_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return passengers.unmatched_tickets(_tickets(spark, base_dir), _legs(spark, base_dir))


def ticket_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets breaking the ticket model, one row per broken rule, written to quarantine."""
    bad = passengers.ticket_violations(_tickets(spark, base_dir))
    return write_fresh(bad, new_run_dir(spark, "tickets_quarantine"))


def upsert_airport_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold the newest ticket batch into a statistics store seeded from the stored table."""
    return upsert_newest_batch(
        spark, new_run_dir(spark, "airport_statistics"), read_table(spark, base_dir, "airport_stats"),
        _tickets(spark, base_dir), _legs(spark, base_dir),
    )


def resume_statistics_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold all ticket batches day by day, stopping after three and resuming.

    The second call starts from the published days of the first, as a restarted
    job would; the result is the statistics after every batch.
    """
    root = new_run_dir(spark, "airport_statistics")
    args = (read_table(spark, base_dir, "airport_stats"), _tickets(spark, base_dir), _legs(spark, base_dir))
    fold_batches(spark, root, *args, max_batches=3)
    return fold_batches(spark, root, *args).table()


def airport_statistics_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The airport statistics as they stood after each daily ticket batch."""
    return statistics_history(fold_batches(
        spark, new_run_dir(spark, "airport_statistics"), read_table(spark, base_dir, "airport_stats"),
        _tickets(spark, base_dir), _legs(spark, base_dir)))


def carrier_punctuality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_ops.punctuality(quality.dedupe_legs(_legs(spark, base_dir)))


def delay_propagation_by_rotation(spark: SparkSession, base_dir: str) -> DataFrame:
    return rotations.delay_propagation(quality.dedupe_legs(_legs(spark, base_dir)))


def list_ghost_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legs of the operations feed that did not land where planned, before any repair."""
    return ghosts.ghosts(_legs(spark, base_dir))


def repair_ghost_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the ghost legs of the operations feed within 600 s and write all legs."""
    legs = _legs(spark, base_dir)
    repaired = ghosts.repair_ghosts(ghosts.with_departure_arrival(legs), GHOST_WINDOW_SECONDS, save_as=new_run_dir(spark, "legs_by_day"))
    return write_fresh(repaired.select(*legs.columns, "departure_ts", "repaired"), new_run_dir(spark, "legs_repaired"))


# --- models ------------------------------------------------------------------

def score_cancellation_with_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the legs of 2008 with a model that was fitted on earlier years, saved and loaded."""
    legs = _legs(spark, base_dir)
    new_year = F.lit("2008-01-01").cast("date")
    label = F.when(F.col("cancelled") == "Cancel", 1.0).otherwise(0.0)
    path = new_run_dir(spark, "model_cancellation")
    models.save_cancellation(*models.fit_cancellation(legs.where(F.col("flight_date") < new_year).withColumn("label", label)), path)
    return models.score_cancellation(*models.load_cancellation(spark, path), legs.where(F.col("flight_date") >= new_year))


def predict_cancellation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancellation probability of held-out legs from a model fitted on training legs."""
    legs = _legs(spark, base_dir).withColumn(
        "label", F.when(F.col("cancelled") == "Cancel", 1.0).otherwise(0.0)
    )
    train, held = models.split_by_id(legs)
    encoder, model = models.fit_cancellation(train)
    out = new_run_dir(spark, "model_cancellation")
    models.save_cancellation(encoder, model, out)
    return models.score_cancellation(encoder, model, held.drop("label"))


def predict_arrival_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival delay of held-out legs from medians fitted on training legs."""
    legs = _legs(spark, base_dir).where(F.col("arr_delay").isNotNull()).withColumn(
        "label", F.col("arr_delay").cast("double")
    )
    train, held = models.split_by_id(legs)
    model = models.HourlyMedianDelay.fit(train)
    model.save(f"{new_run_dir(spark, 'model_arrival_delay')}/medians")
    return model.predict(held.drop("label", "arr_delay"))
