"""The stages on a small corpus made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(9)
    fresh = lambda k: " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(k))
    item, twin = fresh(30), fresh(200)
    rows = [(i, fresh(60) + (" vilefool" if i % 5 == 0 else ""), f"s{i % 4}") for i in range(300)]
    rows += [(1001, twin, "s0"), (1002, twin + " more", "s1"), (1003, twin, None), (1003, twin, None), (1004, f"{fresh(20)} {item} {fresh(9)}", "s2"),
             (1005, None, "s1"), (None, fresh(50), "s1"), (1006, "", "s1")]
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, docs, str(tmp_path)).persist()
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns[:5] == before.columns
    clean = {i for i in range(300) if i % 5}
    assert clean <= set(kept["toxicity"]) and not {i for i in range(300) if i % 5 == 0} & set(kept["toxicity"])
    assert len({1001, 1002, 1003} & set(kept["near_copies"])) == 1 and kept["near_copies"].count(1003) <= 1
    assert clean | {1004, 1005, 1006, None} <= set(kept["near_copies"])
    assert set(kept["near_copies"]) - set(kept["decontamination"]) == {1004}
    assert set(kept["mixing"]) <= set(kept["decontamination"]) and sorted(map(str, kept["mixing"])) == sorted(map(str, kept["sharding"]))
    sizes = [r["count"] for r in docs.groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert docs.select("shard", "slot").distinct().count() == docs.count()
    assert docs.where(F.col("slot") < 0).count() == 0
