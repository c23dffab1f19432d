"""Judge URLs by host and path rules through hashed expressions.

A URL is expanded into every host suffix joined with every path prefix that
ends at a slash. Rules are listed under the same kind of expression. The two
meet in an equi-join on the first eight digits of the expression's SHA-256;
the full digest, the rest of the rule's path and the rules' precedence are
checked on what the join returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.sources.tables import read_table

RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    """A path up to its last slash, slash included."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def _expressions(host: Column, path: Column, most_labels: int, most_steps: int) -> Column:
    """Host suffixes with path prefixes, no longer than any rule has: so a long URL has few and short ones."""
    labels, steps = F.split(host, r"\."), F.split(_folder(path), "/", most_steps + 1)
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
                        lambda i: F.array_join(F.slice(labels, F.size(labels) - i + 1, i), "."))
    # The last step is what follows the last slash, which is nothing, or what lies deeper than all rules.
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(
        F.array_join(F.slice(steps, F.lit(1), i - 1), "/"), F.when(i > 1, F.lit("/")).otherwise(F.lit(""))))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, F.lit("\n"), p))))


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to rows with a ``url``.

    ``rules`` has host, path and verdict. A rule fits its host and all its
    subdomains if the URL's path starts with the rule's path. Of several, the
    one with the longest host and path wins, then the longest host. URLs that no
    rule fits get ``otherwise`` and a null rule. A null url, or one without
    ``://``, has an empty host and path. All rows are kept, repeated ones too. Without
    rules all URLs get ``otherwise``.
    """
    keep = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    listed = rules.select(
        F.sha2(F.concat("host", F.lit("\n"), _folder(F.col("path"))), 256).alias("_listed"),
        F.col("path").alias("_rule_path"), F.concat("host", "path").alias("_rule"), F.length("host").alias("_host_length"),
        F.col("verdict").alias("_verdict")).withColumn("_prefix", F.substring("_listed", 1, 8))
    # Two numbers for all rules: how many labels and steps the longest has.
    labels, steps = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))).first()
    rows = urls.select(*keep, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                       F.monotonically_increasing_id().alias("_row"))
    asked = rows.withColumn("_digest", F.explode(F.transform(_expressions(F.col("host"), F.col("path"), labels or 1, steps or 1),
                                                             lambda e: F.sha2(e, 256))))
    met = asked.withColumn("_prefix", F.substring("_digest", 1, 8)).join(listed, "_prefix", "left")
    fits = (F.col("_digest") == F.col("_listed")) & F.startswith(F.col("path"), F.col("_rule_path"))
    best = F.max(F.when(fits, F.struct(F.length("_rule").alias("length"), "_host_length", "_rule", "_verdict")))
    row = F.struct(*keep, "host", "path")
    return met.groupBy("_row").agg(F.first(row).alias("_kept"), best.alias("_best")).select(
        "_kept.*", F.col("_best._rule").alias("rule"), F.coalesce("_best._verdict", F.lit(otherwise)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by the standing rules."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")
