"""Quality rules for documents, with a check of their character and word distribution.

Two histograms describe a document: the classes of its characters, and how often
it uses common words. Both are compared with references per language by
Jensen-Shannon distance. Common words are those that most documents of a language
have. The references are the histograms of all documents of a language that pass the
plain rules. A document is kept if some language is close enough in both; histograms
of very short texts say little and are not compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.common import save, words
from skyfold.sources.tables import read_table

COMMON = 10
SAMPLE = 0.01  # of the documents, to find likely common words
LIKELY = 10  # words counted one by one for each common word wanted
GROUPS = 8192  # of all other words, per language
CLASSES = ("lower", "upper", "digit", "point", "other")

MAX_CHAR_DISTANCE = 0.20
MAX_WORD_DISTANCE = 0.25
MIN_CHARS = 100
MIN_WORDS = 40
WINDOW = 5  # words; describe() joins runs of two and four to it


def _document_words(docs: DataFrame) -> DataFrame:
    """The distinct words of each document, one per row, with its language."""
    return docs.select("lang", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))


def _most_common(found: DataFrame, each: int) -> list[str]:
    counts = found.groupBy("lang", "word").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    best = counts.withColumn("place", place).where(F.col("place") <= each).select("word").distinct().collect()
    return [r["word"] for r in best]


def common_words(docs: DataFrame, each: int = COMMON) -> list[str]:
    """The words that stand in most documents of each language, ``each`` per language; ties go by the alphabet.

    A document counts a word once, so junk that repeats a word does not make it common.

    Nearly all distinct words are rare, and counting each of them would shuffle most of the
    text. So only likely words, found in a sample, are counted one by one, and all others in
    groups by hash. No word has more documents than its group: where every group has fewer
    than the likely words, these are the answer. Languages where one has not are counted in full.
    """
    docs = docs.where("lang is not null")
    likely = F.col("word").isin(_most_common(_document_words(docs.sample(SAMPLE, seed=1)), LIKELY * each))
    counts = _document_words(docs).groupBy(
        "lang", F.when(likely, F.col("word")).alias("word"), F.when(~likely, F.pmod(F.xxhash64("word"), F.lit(GROUPS))).alias("group")).agg(
        F.count("*").alias("n"))
    # Groups have no word and go before likely words with the same count.
    place = F.count("word").over(Window.partitionBy("lang").orderBy(F.desc("n"), F.asc_nulls_first("word")))
    best = counts.withColumn("place", place).where(
        F.col("place") <= F.when(F.col("word").isNull(), each - 1).otherwise(each)).select("lang", "word").distinct().collect()
    unsure = {r["lang"] for r in best if r["word"] is None}
    found = {r["word"] for r in best if r["lang"] not in unsure}
    if unsure:
        found.update(_most_common(_document_words(docs.where(F.col("lang").isin(*unsure))), each))
    return sorted(found)


def _base(docs: DataFrame, common: Sequence[str]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    df = docs.select("doc_id", "lang", text.alias("text"), words(F.col("text")).alias("w"))
    df = df.withColumn("h", F.transform("w", lambda x: F.xxhash64(x)))
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return df.withColumns({
        "n_words": F.size("w").cast("long"),
        "word_chars": F.length(F.array_join("w", "")).cast("long"),
        "lines": lines,
        # All that is neither a lower-case letter nor blank: usually a small part.
        "rest": F.regexp_replace("text", r"[\p{Ll}\x20\x09-\x0D]+", ""),
        "pairs": _joined("h", "h", 1),
        "hits": F.filter("h", lambda x: x.isin(*[F.xxhash64(F.lit(w)) for w in common])) if common else F.array().cast("array<bigint>"),
    })


def _joined(left: str, right: str, after: int) -> Column:
    """Hashes of each run in ``left`` together with the run in ``right`` that starts ``after`` places later."""
    return F.zip_with(F.slice(left, F.lit(1), F.greatest(F.size(right) - after, F.lit(0))),
                      F.slice(right, F.lit(after + 1), F.greatest(F.size(right) - after, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def _without(column: str, pattern: str) -> Column:
    return F.length(column) - F.length(F.regexp_replace(column, pattern, ""))


def describe(docs: DataFrame, common: Sequence[str]) -> DataFrame:
    """The plain counts of each document and its two histograms, the second over ``common`` words and all others.

    ``docs`` needs doc_id, lang and text. Null text counts as empty. A word is
    repeated if it stands in a window of five words that the text has twice or
    more, the first one included; each word counts once.
    """
    # Runs of two words, then four, then five; the last only where a run of four repeats.
    df = _base(docs, common).withColumn("fours", _joined("pairs", "pairs", 2)).withColumn(
        "windows", F.when(F.size(F.array_distinct("fours")) < F.size("fours"), _joined("fours", "h", 4)))
    df = df.select(
        "doc_id", "lang", "n_words", "word_chars",
        (F.length("rest") - F.length(F.translate("rest", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length("rest").alias("n_rest"), _without("rest", r"\p{Lu}+").alias("upper"),
        _without("rest", r"[0-9]+").alias("digit"), _without("rest", r"[.,;:!?'\"()\-]+").alias("point"), "hits",
        # Windows sorted by hash, only where one repeats at all.
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
            F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    df = df.withColumn("again", F.expr(
        "sort_array(transform(filter(ordered, (e, k) -> e.h = get(ordered, k - 1).h OR e.h = get(ordered, k + 1).h), e -> e.i))"))
    covered = F.expr(f"aggregate(transform(again, (p, k) -> least({WINDOW}, coalesce(get(again, k + 1) - p, {WINDOW}))), 0L, (a, x) -> a + x)")
    counted = F.array(*[F.size("hits") - F.size(F.array_remove("hits", F.xxhash64(F.lit(w)))) for w in common])
    return df.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(F.col("word_chars") - F.col("n_rest"), "upper", "digit", "point",
                F.col("n_rest") - F.col("upper") - F.col("digit") - F.col("point")).cast("array<double>").alias("chars"),
        F.concat(counted.cast("array<double>"), F.array(F.col("n_words") - F.size("hits")).cast("array<double>")).alias("common"))


def base_failed() -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _share(counts: str) -> Column:
    total = F.greatest(F.aggregate(counts, F.lit(0.0), lambda a, x: a + x), F.lit(1.0))
    return F.transform(counts, lambda x: x / total)


def _distance(shares: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of a histogram from a fixed one."""
    half = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = F.zip_with(shares, F.array(*[F.lit(float(q)) for q in reference]),
                       lambda p, q: half(p, (p + q) / 2) + half(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def language_references(described: DataFrame, common: Sequence[str]) -> dict[str, dict[str, list[float]]]:
    """Mean histograms per language, over all its documents that pass the plain rules."""
    passed = described.where(F.col("lang").isNotNull() & ~base_failed())
    sizes = {"chars": len(CLASSES), "common": len(common) + 1}
    means = [F.array(*[F.avg(F.get(name + "_share", F.lit(i))) for i in range(n)]).alias(name) for name, n in sizes.items()]
    rows = passed.withColumns({f"{name}_share": _share(name) for name in sizes}).groupBy("lang").agg(*means).collect()
    return {r["lang"]: {name: list(r[name]) for name in sizes} for r in rows}


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, distances, base_failed and kept.

    ``char_distance`` and ``word_distance`` are those to the closest language;
    they are null where the text is too short to compare. Repeated rows are judged like
    any others; if no document has a language, only the plain rules decide. Columns other
    than doc_id, lang and text play no part.
    """
    common = common_words(docs)
    described = save(describe(docs, common), "quality_counts")
    references = language_references(described, common)
    df = described.withColumns({"chars": _share("chars"), "common": _share("common"), "base_failed": base_failed()})
    long_words, long_chars = F.col("n_words") >= MIN_WORDS, F.col("word_chars") >= MIN_CHARS

    def near(lang: str, reference: dict[str, list[float]]) -> Column:
        word, char = _distance("common", reference["common"]), _distance("chars", reference["chars"])
        # The closest language is the one whose worse distance, as a share of its limit, is the smallest.
        worse = F.greatest(F.when(long_words, word / MAX_WORD_DISTANCE).otherwise(0.0), F.when(long_chars, char / MAX_CHAR_DISTANCE).otherwise(0.0))
        return F.struct(worse.alias("worse"), word.alias("word"), char.alias("char"), F.lit(lang).alias("lang"))

    closest = F.array_min(F.array(*[near(lang, r) for lang, r in sorted(references.items())])) if references else F.lit(None).cast(
        "struct<worse:double,word:double,char:double,lang:string>")
    df = df.withColumn("closest", closest).withColumns({
        "char_distance": F.when(long_chars, F.col("closest.char")),
        "word_distance": F.when(long_words, F.col("closest.word"))})
    normal = (F.coalesce("char_distance", F.lit(0.0)) <= MAX_CHAR_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                     (~F.col("base_failed") & normal).alias("kept"), "char_distance", "word_distance",
                     F.col("closest.lang").alias("closest_lang"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return judge_quality(read_table(spark, folder, "documents"))
