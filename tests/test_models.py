"""Prediction jobs meet their quality bars on held-out legs."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from skyfold.operators.models import TargetEncoder
from skyfold.plans.jobs import predict_arrival_delay, predict_cancellation


def test_cancellation_auc(spark, sf001):
    legs = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    scored = predict_cancellation(spark, sf001)
    held = legs.where(F.col("leg_id") % 5 == 0)
    assert scored.count() == held.count()
    labelled = scored.join(held.select("leg_id", (F.col("cancelled") == "Cancel").cast("double").alias("y")), "leg_id")
    assert labelled.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y").evaluate(labelled)
    assert auc >= 0.64


def test_delay_beats_training_median(spark, sf001):
    legs = spark.read.parquet(f"{sf001}/flight_legs.parquet").where(F.col("arr_delay").isNotNull())
    median = legs.where(F.col("leg_id") % 5 != 0).agg(F.percentile("arr_delay", 0.5)).first()[0]
    scored = predict_arrival_delay(spark, sf001).join(legs.select("leg_id", "arr_delay"), "leg_id")
    assert scored.count() == legs.where(F.col("leg_id") % 5 == 0).count()
    err = scored.agg(F.avg(F.abs(F.col("predicted_delay") - F.col("arr_delay"))).alias("model"),
                     F.avg(F.abs(F.lit(median) - F.col("arr_delay"))).alias("base")).first()
    assert err["model"] <= err["base"]


def test_rates_reach_the_legs_without_sorting_them(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id AS leg_id", "id % 7 AS origin", "CAST(id % 2 AS double) AS label")
    rows.write.parquet(str(tmp_path / "legs"))
    legs = spark.read.parquet(str(tmp_path / "legs"))
    rated = TargetEncoder.fit(legs.repartition(3), "label", [("origin",)]).transform(legs)
    plan = rated._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert rated.count() == 1000


def test_rates_above_the_session_limit_are_sent_to_the_legs(spark, tmp_path):
    spark.range(20000).selectExpr("id AS leg_id", "id % 9000 AS origin", "CAST(id % 2 AS double) AS label").write.parquet(str(tmp_path / "legs"))
    legs = spark.read.parquet(str(tmp_path / "legs"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1k")
    try:
        rated = TargetEncoder.fit(legs, "label", [("origin",)]).transform(legs)
        plan = rated._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert rated.where("rate_origin BETWEEN 0 AND 1").count() == 20000
    finally:
        spark.conf.set(limit, before)
