"""Checks of landed files, and what was known of departures, against reference SQL and small cases."""

from __future__ import annotations

import datetime
import os

import pytest

from compare import assert_same_rows, data_root, duck
from tarmac.operators.departures import status_spans
from tarmac.plans import departures, departures_sql, landed_checks, landed_checks_sql
from tarmac.schema import FLIGHT_COLUMNS
from tarmac.sources.tables import read_departure_reports


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (landed_checks.resent_file_report, landed_checks_sql.RESENT_FILE_REPORT_SQL),
    (landed_checks.landing_drift_report, landed_checks_sql.LANDING_DRIFT_REPORT_SQL),
    (departures.departure_status_as_of, departures_sql.DEPARTURE_STATUS_AS_OF_SQL),
    (lambda spark, tables_dir: status_spans(read_departure_reports(spark, tables_dir)), departures_sql.DEPARTURE_STATUS_INTERVALS_SQL),
])
def test_report_matches_sql(spark, table_set, job, sql):
    tables_dir = os.path.join(data_root(), table_set)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


def test_partly_resent_files(spark, scratch_dir):
    """Lines made up for the test: whole and partial copies, copies of copies, and lines that every file has."""
    start, rows = datetime.datetime(2026, 3, 1), []
    common = [("1", None, "DL", "", "x", "0", str(i)) for i in range(4)]
    own = lambda name, n: [(name, *["1"] * 5, str(i)) for i in range(n)]
    files = {
        "a": (0, own("a", 20)), "b": (1, own("b", 20)), "copy1": (2, own("a", 20)), "copy2": (2, own("a", 20)[::-1] * 2),
        "half": (3, own("a", 8) + own("b", 10) + own("h", 2)), "less": (4, own("a", 5) + own("l", 9)), "more": (5, own("a", 20) + own("m", 9)),
        "only common": (6, []), "again common": (7, []), "before": (-1, own("h", 2) + own("n", 2)),
    }
    for name, (hour, lines) in files.items():
        for i, line in enumerate(lines + common):
            rows.append((name, i + 2, start + datetime.timedelta(hours=hour), *line))
    fields = ", ".join(f"{c} string" for c in FLIGHT_COLUMNS)
    spark.createDataFrame(rows, f"source_file string, line_no int, landed_at timestamp, {fields}").write.parquet(
        f"{scratch_dir}/flight_lines.parquet")
    got = landed_checks.resent_file_report(spark, scratch_dir)
    found = {r.source_file: (r.repeats_file, r.common_lines) for r in got.collect()}
    assert found == {"copy1": ("a", 24), "copy2": ("a", 24), "half": ("b", 14), "less": ("a", 9), "more": ("a", 24),
                     "only common": ("before", 4), "again common": ("before", 4)}
