from __future__ import annotations

import gzip
import io
import os

import pyarrow as pa
from pyspark.sql import functions as F

from compare import assert_same_rows
from tarmac.llm.queries import URL_RULES, archived_pages
from tarmac.llm.reference_sql import ARCHIVED_PAGES_SQL
from tarmac.llm.url_filter import fit_trees, judge_urls, label_urls
from tarmac.llm.warc import make_record, parse_record, records_in_range

PAGES = "page_id long, url string, html string, verdict string, label double, path string"


def test_rules_and_hosts(spark):
    urls = {"http://A.com/x?u=1": ("a.com", "/x", "com/", "allow"), "https://m.example.com/en/5#t": ("m.example.com", "/en/5", "example.com/en/", "block"),
            "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "http://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"), "http://com": ("com", "", None, None),
            "ftp://x.telecom/": ("x.telecom", "/", None, None), "no host": ("", "", None, None), None: ("", "", None, None),
            "": ("", "", None, None), "a\nb://C.net?p=1://q": ("c.net", "", None, None)}
    pages = spark.createDataFrame([(i, u, None, "v", 0.0, "p") for i, u in enumerate(urls)], PAGES)
    rows = judge_urls(pages, URL_RULES).orderBy("page_id").collect()
    assert len(rows) == len(urls)
    for row, (host, path, rule, verdict) in zip(rows, urls.values()):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_trees_learn_what_the_rules_block(spark):
    # made-up URLs: those blocked have long numbers and parameters
    good = [f"http://site{i % 9}.com/blog/post" for i in range(200)]
    bad = [f"http://c{i % 9}.net/es/{i * 7919}?a={i}&b={i}" for i in range(200)]
    new = ["http://other.org/blog/post", "http://d1.org/x/8123912?a=1&b=2"]
    rows = [(i, u, None, None, None, None) for i, u in enumerate(good + bad + new)]
    found = judge_urls(spark.createDataFrame(rows, PAGES), URL_RULES).where("rule is null").orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["allow", "block"]


def test_trees_see_every_kind_of_url_however_often_one_occurs(spark):
    # made-up URLs: two that occur very often, and two that no rule fits
    often = spark.range(120_000).selectExpr(
        "id as page_id", "if(id % 2 = 0, 'http://site.com/blog/post', 'http://c1.net/es/8123912?a=1&b=2') as url")
    new = spark.createDataFrame([(-2, "http://other.org/blog/post"), (-1, "http://d1.org/x/8123912?a=1&b=2")], often.schema)
    found = judge_urls(often.union(new), URL_RULES).where("rule is null").orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["allow", "block"]


def test_every_split_owns_its_records():
    payloads = [os.urandom(n) for n in (0, 10, 100_000, 3, 70_000)] + [gzip.compress(b"WARC/1.1 not a record") * 3]
    data = b"".join(gzip.compress(make_record(i, "u", p, "d", None, "t")) for i, p in enumerate(payloads))
    for size in (50, 1000, 65_536, len(data)):
        with pa.PythonFile(io.BytesIO(data), mode="r") as file:
            found = [parse_record(r) for at in range(0, len(data), size)
                     for r in records_in_range(file, at, min(len(data), at + size))]
        assert [r[-1] for r in found] == payloads


def test_records_inside_payloads_are_not_pages():
    """The payload is an archive itself, stored without compression in the outer one."""
    inner = gzip.compress(make_record(99, "u", b"inner", "d", None, "t"))
    payloads = [b"a" * 300, b"x" * 200 + inner + b"y" * 200, b"b" * 300]
    data = b"".join(gzip.compress(make_record(i, "u", p, "d", None, "t"), 0) for i, p in enumerate(payloads))
    assert inner in data
    for size in (40, 333, len(data)):
        with pa.PythonFile(io.BytesIO(data), mode="r") as file:
            found = [parse_record(r) for at in range(0, len(data), size)
                     for r in records_in_range(file, at, min(len(data), at + size))]
        assert [r[-1] for r in found] == payloads


def test_headers_in_other_spellings():
    record = b"WARC/1.0\r\nwarc-type:response\r\nWARC-RECORD-ID:  <urn:a>\r\nContent-length:17\r\n\r\nHTTP/1.1 200\r\n\r\nx\r\n\r\n"
    assert parse_record(record)[:2] == ("response", "<urn:a>") and parse_record(record)[-1] == b"x"


def test_trees_judge_hosts_that_they_never_saw(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "pages.parquet"))
    known = label_urls(pages, URL_RULES).withColumn("kept_out", F.expr("pmod(xxhash64(host, 9), 4) = 0"))
    model = fit_trees(known.where("not kept_out"))
    judged = model.transform(known.where("kept_out and rule is not null"))
    assert judged.agg(F.avg(F.expr("double((prediction = 1) = (rule_verdict = 'block'))"))).first()[0] > 0.9


def test_round_trip_of_odd_pages(spark, scratch_dir):
    import duckdb

    page = "<p>made-up page</p>" * 20
    rows = [(1, "http://a/\r\nX: y", page), (2, None, page), (3, "é ü", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"),
            (0, "u", page), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 30)]
    pages = spark.createDataFrame([(*r, None, None, None) for r in rows], PAGES)
    for name, table in (("all", pages), ("none", pages.limit(0))):
        table.write.parquet(f"{scratch_dir}/{name}/pages.parquet")
        con = duckdb.connect()
        con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{scratch_dir}/{name}/pages.parquet/*.parquet')")
        assert_same_rows(archived_pages(spark, f"{scratch_dir}/{name}"), con, ARCHIVED_PAGES_SQL)
