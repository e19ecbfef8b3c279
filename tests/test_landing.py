"""Landed lines made up for the tests: odd text, and files in any order."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from tarmac.functions.parsing import strict_int
from tarmac.operators.quality import data_quality_report
from tarmac.plans import reports
from tarmac.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from tarmac.streaming import landing


def test_integers_and_carriers_end_where_they_should(spark):
    texts = ["5", "+5", " 5 ", "5\n", "5\n\n", "5.0", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_int(F.col("t")).alias("n")).collect()
    assert [r.n for r in rows] == [5, 5, 5, None, None, None, None]
    flights = spark.createDataFrame([(1, 1, c, 1, 1, 0, 0) for c in ("DL", "DL\n")], FLIGHT_SCHEMA)
    airports = spark.createDataFrame([(1,)], "airport_id int")
    report = {r["column"]: r["invalid"] for r in data_quality_report(flights, airports).collect()}
    assert report["Carrier"] == 1


def test_old_files_that_land_late_are_reported(spark, scratch_dir):
    checkpoint, folder, out = (os.path.join(scratch_dir, x) for x in ("checkpoint", "landing", "report"))
    for day in (28, 14, 1, 27):
        lines = [(f"f{day}", i, datetime.datetime(2026, 4, day), "1", "1", "DL", "1", "1", v, "0") for i, v in enumerate("05x")]
        spark.createDataFrame(lines, landing.LINES_SCHEMA).write.mode("append").parquet(folder)
        landing.file_report_stream(spark, folder, out, checkpoint)
    rows = landing.read_file_report(spark, out).collect()
    assert sorted((r.source_file, r.lines, r.good, r.bad) for r in rows) == [(f, 3, 2, 1) for f in ("f1", "f14", "f27", "f28")]


def test_ingest_writes_good_and_bad_lines(spark, small_dir, scratch_dir):
    good = reports.flights_csv_ingest(spark, small_dir, f"{scratch_dir}/out").count()
    bad = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    assert good + bad.count() == spark.read.parquet(f"{small_dir}/flight_lines.parquet").count()
    assert bad.count() == reports.line_quarantine(spark, small_dir, f"{scratch_dir}/bad").count() > 0


def test_ingest_of_csv_files_keeps_line_numbers(spark, scratch_dir):
    """Files made up for the test; one record takes three lines."""
    header = ",".join(FLIGHT_COLUMNS)
    files = {"a.csv": [header, "1,2, DL ,10,20,5,6", '1,2,AA,10,20,5,"7\n8\n9"', "1,2,AA,10,20,,", "x,2,AA,10,20,1,1", "3,2,UA,10,20,1,1"],
             "b.csv": [header, *[f"{i % 28 + 1},1,B6,1,2,{i},{i}" for i in range(500)]], "c.csv": [header]}
    for name, lines in files.items():
        with open(f"{scratch_dir}/{name}", "w") as file:
            file.write("\n".join(lines) + "\n")
    rows = reports.flights_csv_ingest(spark, f"{scratch_dir}/*.csv", out_dir=f"{scratch_dir}/out").collect()
    got = {(r.source_file[-5:], r.line_no): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) == 503
    assert {k: v for k, v in got.items() if k[0] == "a.csv"} == {
        ("a.csv", 2): (1, 2, "DL", 10, 20, 5, 6), ("a.csv", 6): (1, 2, "AA", 10, 20, None, None), ("a.csv", 8): (3, 2, "UA", 10, 20, 1, 1)}
    assert all(got["b.csv", i + 2][-1] == i for i in range(500))
    bad = spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()
    assert sorted((r.line_no, r.ArrDelay) for r in bad) == [(3, "7\n8\n9"), (7, "1")]
