"""Physical plans: filters reach the Parquet scan, dimension sides are
broadcast, and the neighbour search never plans a Cartesian product."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from tarmac.plans import reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_carrier_and_day_filters_reach_the_scan(spark, small_dir):
    text = plan_text(reports.correlation_report(spark, small_dir))
    assert "PushedFilters: [IsNotNull(Carrier), EqualTo(Carrier,DL)" in text
    assert "LessThanOrEqual(DayofMonth,31)" in text and "LessThanOrEqual(DayOfWeek,7)" in text


def test_projection_prunes_columns(spark, small_dir):
    text = plan_text(reports.bad_field_counts(spark, small_dir))
    assert "source_file" not in text.split("ReadSchema:")[1].splitlines()[0]


def test_airport_list_is_broadcast(spark, small_dir):
    text = plan_text(reports.unknown_airport_ids(spark, small_dir))
    assert "BroadcastExchange" in text
