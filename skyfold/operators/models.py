"""Learning from past legs: cancellation chance and arrival delay.

Features use only what is known before departure -- the schedule (date,
clock times), carrier, flight number, route, distance -- and the labels of the
training rows. Categorical context becomes smoothed target rates: one grouped
aggregation per key over the training rows, joined back by key. Training rows
see their group's rate with their own label left out, so the model never
learns from a feature that contains its own answer. The encoding tables are
bounded by the number of distinct keys (months, airports, days), not by the
number of legs.

Cancellation: Spark ML logistic regression on the log-rates. Arrival delay:
the median delay of the training legs scheduled in the same hour (a
piecewise-constant median regressor, which minimises absolute error), from a
mergeable approximate-quantile aggregate so that large groups never gather in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.plans.commits import write_fresh
from skyfold.session import new_run_dir

# Context keys whose cancellation rate is a feature.
CANCEL_KEYS: tuple[tuple[str, ...], ...] = (
    ("month",), ("year", "month"), ("origin",), ("dest",), ("carrier",), ("dep_hour",),
    ("flight_date",), ("flight_date", "origin"), ("flight_date", "dest"),
)

# A table of label rates goes to the legs up to this many rows (about 100 MB in memory).
ROWS_TO_SEND = 1_000_000


def schedule_columns(legs: DataFrame) -> DataFrame:
    """Add the derived schedule keys used by the models."""
    return (
        legs.withColumn("year", F.year("flight_date"))
        .withColumn("month", F.month("flight_date"))
        .withColumn("dep_hour", F.floor(F.col("crs_dep_time") / 100).cast("int"))
    )


def split_by_id(legs: DataFrame, id_col: str = "leg_id", folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Training rows (id mod folds != 0) and held-out rows (id mod folds == 0)."""
    held = (F.col(id_col) % folds) == 0
    return legs.where(~held), legs.where(held)


def _name(keys: Sequence[str]) -> str:
    return "rate_" + "_".join(keys)


@dataclass
class TargetEncoder:
    """Smoothed per-key label means, fitted on training rows only.

    The tables are saved when they are fitted. Read back, their rows are cheap to count, so
    they are sent to the legs up to a fixed size instead of shuffling all legs for each.
    """

    tables: dict[tuple[str, ...], DataFrame]
    prior: float
    strength: float

    @classmethod
    def fit(cls, train: DataFrame, label: str, keys: Sequence[Sequence[str]],
            strength: float = 20.0) -> "TargetEncoder":
        prior = train.agg(F.avg(label)).first()[0] or 0.0
        folder = new_run_dir(train.sparkSession, "label_rates")
        tables = {
            tuple(k): write_fresh(train.groupBy(*k).agg(F.sum(label).alias("_s"), F.count(F.lit(1)).alias("_n")), f"{folder}/{'__'.join(k)}")
            for k in keys
        }
        return cls(tables, float(prior), strength)

    def _rate(self, s: Column, n: Column) -> Column:
        return (s + F.lit(self.strength * self.prior)) / (n + F.lit(self.strength))

    def transform(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Add one ``rate_*`` column per key. With ``label`` (training rows), each
        row's own label is left out of its rate."""
        for keys, table in self.tables.items():
            df = df.join(F.broadcast(table) if table.count() <= ROWS_TO_SEND else table, list(keys), "left")
            s, n = F.coalesce(F.col("_s"), F.lit(0.0)), F.coalesce(F.col("_n"), F.lit(0))
            if label is not None:
                s, n = s - F.col(label), n - 1
            df = df.withColumn(_name(keys), self._rate(s, n)).drop("_s", "_n")
        return df

    def save(self, path: str) -> None:
        for keys, table in self.tables.items():
            table.write.parquet(f"{path}/{'__'.join(keys)}")
        spark = next(iter(self.tables.values())).sparkSession
        spark.createDataFrame([(self.prior, self.strength)], "prior double, strength double").write.parquet(f"{path}/smoothing")

    @classmethod
    def load(cls, spark: SparkSession, path: str, keys: Sequence[Sequence[str]]) -> "TargetEncoder":
        """Read back what :meth:`save` wrote; the training rows are not needed."""
        smoothing = spark.read.parquet(f"{path}/smoothing").first()
        return cls({tuple(k): spark.read.parquet(f"{path}/{'__'.join(k)}") for k in keys}, smoothing["prior"], smoothing["strength"])


def _log_rates(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    for k in keys:
        df = df.withColumn(f"log_{_name(k)}", F.log(F.greatest(F.col(_name(k)), F.lit(1e-6))))
    return df


def fit_cancellation(train: DataFrame) -> tuple[TargetEncoder, PipelineModel]:
    """Fit the cancellation model on training legs with a 0/1 ``label``."""
    train = schedule_columns(train)
    encoder = TargetEncoder.fit(train, "label", CANCEL_KEYS)
    data = _log_rates(encoder.transform(train, label="label"), CANCEL_KEYS)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{_name(k)}" for k in CANCEL_KEYS], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=50),
    ])
    return encoder, pipeline.fit(data)


def save_cancellation(encoder: TargetEncoder, model: PipelineModel, path: str) -> None:
    """Save the fitted model with all that scoring needs."""
    model.write().save(f"{path}/model")
    encoder.save(f"{path}/encodings")


def load_cancellation(spark: SparkSession, path: str) -> tuple[TargetEncoder, PipelineModel]:
    return TargetEncoder.load(spark, f"{path}/encodings", CANCEL_KEYS), PipelineModel.load(f"{path}/model")


def score_cancellation(encoder: TargetEncoder, model: PipelineModel, legs: DataFrame) -> DataFrame:
    data = _log_rates(encoder.transform(schedule_columns(legs)), CANCEL_KEYS)
    return model.transform(data).select("leg_id", vector_to_array("probability")[1].alias("probability"))


@dataclass
class HourlyMedianDelay:
    """Median arrival delay per scheduled departure hour, with the overall median
    for hours the training rows do not cover."""

    medians: DataFrame
    overall: float

    @classmethod
    def fit(cls, train: DataFrame, accuracy: int = 10000) -> "HourlyMedianDelay":
        train = schedule_columns(train)
        overall = train.agg(F.percentile_approx("label", 0.5, accuracy)).first()[0]
        medians = train.groupBy("dep_hour").agg(
            F.percentile_approx("label", 0.5, accuracy).cast("double").alias("median_delay"),
            F.count(F.lit(1)).alias("legs"),
        )
        return cls(medians, float(overall if overall is not None else 0.0))

    def predict(self, legs: DataFrame) -> DataFrame:
        scored = schedule_columns(legs).join(F.broadcast(self.medians), "dep_hour", "left")
        return scored.select(
            "leg_id", F.coalesce(F.col("median_delay"), F.lit(self.overall)).alias("predicted_delay")
        )

    def save(self, path: str) -> None:
        self.medians.withColumn("overall_median", F.lit(self.overall)).write.parquet(path)
