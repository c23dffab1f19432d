"""URL rules and WARC archives. All pages are made up for the tests."""

import hashlib

from skyfold.llm import urls, warc


def test_urls_like_plain_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", "", "block")]
    found = ["http://x.net/", "HTTPS://A.Example.NET/en/xy?q", "http://b.example.net/en/#t", "http://example.net", "http://notexample.net/en/",
             "http://org/", "http://a.org", "http://a.com/net/", "no scheme", None, "", "http:///p", "a://b://c.net/d/e/f", "http://x.net/", "x://é.net/ü\n/"]
    rows = [(i, u) for i, u in enumerate(found)] + [(0, "http://x.net/")]
    table = spark.createDataFrame(rows, "page_id long, url string")

    def judge(url):
        rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
        host, slash, path = rest.partition("/")
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and (slash + path).startswith(p)]
        best = max(fit, default=(0, 0, None, "allow"))
        return host, slash + path, best[2], best[3]

    got = urls.judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got if r.rule) == sorted((i, *judge(u)) for i, u in rows if judge(u)[2])
    assert sorted((r.page_id, r.host, r.path, r.verdict) for r in got) == sorted((i, judge(u)[0], judge(u)[1], judge(u)[3]) for i, u in rows)


def test_archives_round_trip(spark, tmp_path):
    record = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    bodies = [None, "", "short", "é" * 700, "é" * 700, "é" * 700, record, f"a{record}{record}b", "WARC/1.0\r\n", "x" * 5000 + "WARC/1.0\r\nContent-Length: 99999999\r\n\r\n",
              "\r\n\r\n", "end\r\n", "WARC/1.0\r\n" * 300, record * 40, "short"] + [f"page {i} " * (i % 90) for i in range(200)]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\n" if i % 7 else None, b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        path = str(tmp_path / "archive")
        warc.write_pages(pages.coalesce(2), path)
        records = warc.read_records(spark, path)
        got = {r.page_id: r for r in warc.page_records(records).collect()}
        payloads = {bytes(r.payload) for r in records.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(bodies)
    for i, b in enumerate(bodies):
        data = (b or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest()), i
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 5) if i in (3, 4) else ("response", None))
        assert data in payloads or i in (3, 4)


def test_very_long_urls(spark):
    rows = [(1, "http://" + "a." * 50_000 + "net/" + "x/" * 50_000), (2, "http://c.org/" + "y/" * 50_000), (3, "http://example.net/en/" + "z" * 100_000)]
    rules = spark.createDataFrame([r for r in urls.RULES], "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert got == {1: ("net/", "block"), 2: (None, "allow"), 3: ("example.net/en/", "allow")}
    none = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules.limit(0)).collect()
    assert [(r.rule, r.verdict) for r in none] == [(None, "allow")] * 3
