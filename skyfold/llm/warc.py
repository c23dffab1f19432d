"""Write web pages as WARC archives and read archives back, whatever the payloads hold.

Archives are read in splits, so a reader may start anywhere and a payload may
contain text that looks like the start of a record. Every task therefore only
proposes records: the offset of each start it sees, and where the record would
end by its stated length. A candidate is real if it can be reached from the start
of its file. Stretches in which each candidate ends where the next begins are
followed as one; from stretch to stretch the links are shortened by pointer
jumping, which doubles their reach in every turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.common import save
from skyfold.session import new_run_dir
from skyfold.sources.tables import read_table

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP
MIN_REVISIT_BYTES = 1000


def write_pages(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``path``.

    The payload is the html in UTF-8; null counts as empty. Of pages with equal
    payloads of at least 1000 bytes only the one with the largest page_id is
    stored; the others become revisit records that refer to it. Line breaks and
    other control characters in a url are left out.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", body.alias("body"), F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("bytes"))
    copies = save(rows.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc_copies")
    rows = rows.join(copies, "digest", "left").withColumn("first_id", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")))
    again = F.col("first_id").isNotNull()
    block = F.concat(F.lit(HTTP), F.when(again, F.lit("")).otherwise(F.col("body")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\p{Cntrl}", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\nX-Payload-Length: "), F.col("bytes").cast("string"),
        F.when(again, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
                                     "\r\nWARC-Refers-To: "), name(F.col("first_id")))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(GAP), block, F.lit(GAP[:-1]))
    # The line separator of the text writer is the last byte of each record.
    rows.select(record.alias("value")).write.option("lineSep", "\n").text(path)


def _header(value: Column, name: str) -> Column:
    return F.regexp_extract(F.substring_index(value, GAP, 1), rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """What follows each occurrence of the magic, up to the next: ``value``, its ``size`` and the ``length`` its record states.

    ``file``, ``part`` and ``n`` give its place. The result is saved: another
    reading may divide the files among tasks in another way.
    """
    magic = len(MAGIC)
    rows = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("n"), "value")
    head = F.octet_length(F.substring_index("value", GAP, 1))
    stated = _header(F.col("value"), "Content-Length").try_cast("bigint")
    place = new_run_dir(spark, "warc_segments")
    rows.withColumns({"size": (F.octet_length("value") + magic).cast("long"), "length": head + 2 * len(GAP) + stated + magic}
                     ).write.option("compression", "zstd").parquet(place)
    return spark.read.parquet(place)


def _candidates(segments: DataFrame) -> DataFrame:
    """Each segment's offset in its file, where its record would end, and where the segment ends."""
    rows = segments.drop("value")
    parts = rows.groupBy("file", "part").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("base", F.coalesce(F.sum("total").over(earlier), F.lit(0))).drop("total")
    within = Window.partitionBy("file", "part").orderBy("n")
    # A file starts with the magic, so its first segment is the nothing before it.
    at = F.col("base") + F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - len(MAGIC)
    return rows.join(parts, ["file", "part"]).withColumn("at", at).select(
        "file", "part", "n", "at", (F.col("at") + F.col("length")).alias("next"), (F.col("at") + F.col("size")).alias("end"))


def _reachable(found: DataFrame) -> DataFrame:
    """The candidates that a walk from the start of their file visits."""
    within = Window.partitionBy("file", "part").orderBy("n")
    smooth = F.coalesce(F.lag("next").over(within) == F.col("at"), F.lit(False))
    runs = found.where("at >= 0").withColumn("starts", (~smooth).cast("int")).withColumn("run", F.sum("starts").over(within))
    runs = save(runs.withColumn("run", F.struct("part", "run")).drop("starts"), "warc_runs")
    exits = runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("at"))
    jumps = exits.join(runs.select("file", "at", F.col("run").alias("to")), ["file", "at"]).select("file", "run", "to", F.col("at").alias("enter"))
    reached = save(runs.where("at = 0").select("file", "run", F.col("at").alias("enter")), "warc_reached")
    jumps, known = save(jumps, "warc_jumps"), -1
    while (count := reached.count()) != known:
        known = count
        ahead = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "enter")
        reached = save(reached.union(ahead).distinct(), "warc_reached")
        then = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("_to"), F.col("enter").alias("_enter"))
        jumps = save(jumps.join(then, ["file", "to"]).select("file", "run", F.col("_to").alias("to"), F.col("_enter").alias("enter")), "warc_jumps")
    return runs.join(reached, ["file", "run"]).where("at >= enter").select("file", "part", "n", "at", "next", "end")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed WARC files below ``path``: file, at, header, payload.

    ``header`` is the text of the record's header, ``payload`` its block without
    the HTTP header. A record that its file cuts short is left out, and with it
    whatever follows; text in a payload that looks like a record is payload.
    """
    segments = _segments(spark, path)
    found = save(_candidates(segments), "warc_candidates")
    real = save(_reachable(found), "warc_real")
    # Segments that are not a record of their own: what precedes the first, false starts, and records that false starts divide.
    sizes = found.groupBy("file").agg(F.max("end").alias("file_end"))
    owners = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    divided = real.where("next != end").join(sizes, "file").select("file", "at", "next", (F.col("next") <= F.col("file_end")).alias("whole"))
    odd = found.join(real.select("file", "at", F.lit(True).alias("real")), ["file", "at"], "left").where("real is null or next is null or next != end")
    odd = odd.join(divided.select("file", "at", "whole", F.col("next").alias("until")), ["file", "at"], "left")
    last = F.last(F.when(F.col("real"), F.struct("at", "until", "whole")), ignorenulls=True).over(owners)
    odd = save(odd.withColumn("owner", last).select("file", "part", "n", "at", "owner"), "warc_odd")
    key = ["file", "part", "n"]
    plain = segments.join(odd.select(*key), key, "left_anti").select("file", "value")
    pieces = segments.join(odd.where("owner.whole and at < owner.until"), key).groupBy("file", "owner.at").agg(
        F.array_sort(F.collect_list(F.struct("at", "value"))).alias("pieces"))
    mended = pieces.select("file", F.array_join("pieces.value", MAGIC).alias("value"))
    block = F.expr("substring(value, length(substring_index(value, '\\r\\n\\r\\n', 1)) + 5)")
    whole = plain.unionByName(mended).select("file", F.substring_index("value", GAP, 1).alias("header"), block.alias("block"))
    http = F.octet_length(F.substring_index("block", GAP, 1)) + len(GAP)
    data = F.col("block").cast("binary")
    return whole.select("file", "header", F.substring(data, http + 1, F.octet_length("block") - http - len(GAP)).alias("payload"))


def page_records(records: DataFrame) -> DataFrame:
    """What the records that :func:`write_pages` made say about each page."""
    field = lambda name: _header(F.col("header"), name)
    page = lambda name: F.regexp_extract(field(name), r"^<urn:page:(-?\d+)>$", 1)
    number = lambda c: F.when(c != "", c.cast("bigint"))
    again = field("WARC-Type") == "revisit"
    return records.select(
        number(page("WARC-Record-ID")).alias("page_id"),
        F.when(again, number(field("X-Payload-Length"))).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(again, F.replace(field("WARC-Payload-Digest"), F.lit("sha1:"), F.lit(""))).otherwise(F.sha1("payload")).alias("payload_digest"),
        field("WARC-Type").alias("record_type"), number(page("WARC-Refers-To")).alias("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold."""
    path = new_run_dir(spark, "warc")
    write_pages(read_table(spark, folder, "pages").select("page_id", "url", "html"), path)
    return page_records(read_records(spark, path))
