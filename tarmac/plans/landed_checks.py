"""Checks of landed flight files: those that repeat an earlier one, and days whose delays differ from history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean_flights
from tarmac.operators.landing import landed_flights
from tarmac.schema import FLIGHT_COLUMNS
from tarmac.session import stored
from tarmac.sources.tables import read_flight_lines, read_flights

MEASURES = ("DepDelay", "ArrDelay")
# the 5% level of the two-sample Kolmogorov-Smirnov test
KS_LEVEL = 1.358


def overlapping_files(files: DataFrame, lines: DataFrame, least_share: float) -> DataFrame:
    """Pairs of different files of which the first has ``least_share`` of its lines in the second.

    ``files`` has ``set`` (an id) and ``lines`` (how many); ``lines`` has ``set`` and
    ``line``, without repeats.  A file that shares enough lines with another shares
    one of its rarest, so only those are looked up, rather than lines that every
    file has.  Returns set, other and common_lines.
    """
    spread = lines.groupBy("line").agg(F.count("*").alias("files")).where("files > 1")
    shared = stored(lines.join(spread, "line"), "shared-lines")
    need = F.ceil(F.col("lines") * F.lit(least_share) - 1e-9)
    promising = shared.groupBy("set").agg(F.count("*").alias("shared")).join(files, "set").where(F.col("shared") >= F.greatest(need, F.lit(1)))
    # as many lines as may be missing, and one more; those of one file alone are among the missing
    rarest = F.row_number().over(Window.partitionBy("set").orderBy("files", "line"))
    looked_up = shared.join(promising.select("set", (F.col("shared") - need + 1).alias("look_up")), "set").withColumn(
        "place", rarest).where("place <= look_up").select("set", "line")
    others = shared.select(F.col("set").alias("other"), "line")
    pairs = looked_up.join(others, "line").where("set != other").select("set", "other").distinct()
    common = pairs.join(shared.select("set", "line"), "set").join(others, ["other", "line"]).groupBy("set", "other").agg(
        F.count("*").alias("common_lines"))
    return common.join(files.select("set", "lines"), "set").where(F.col("common_lines") >= need).drop("lines")


def resent_file_report(spark: SparkSession, tables_dir: str, least_share: float = 0.5) -> DataFrame:
    """Landed files of which at least ``least_share`` of the lines stand in one earlier file.

    Files with the same lines form a set, of which only the earliest is compared
    with others; a file sent a thousand times makes no more pairs than one."""
    raw = read_flight_lines(spark, tables_dir)
    # as JSON, a null field is left out and differs from an empty one
    line = F.unhex(F.md5(F.to_json(F.struct(*FLIGHT_COLUMNS))))
    lines = stored(raw.select("source_file", line.alias("line")).distinct(), "file-lines")
    landed = raw.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    half = lambda i: F.bit_xor(F.xxhash64("line", F.lit(i)))
    files = stored(
        lines.groupBy("source_file").agg(F.count("*").alias("lines"), half(1).alias("h1"), half(2).alias("h2")).join(landed, "source_file")
        .select("source_file", "lines", F.struct("landed_at", "source_file").alias("file"), F.struct("lines", "h1", "h2").alias("set")),
        "landed-files")
    sets = files.groupBy("set", "lines").agg(F.min("file").alias("first"))
    first = sets.select("set", F.col("first.source_file").alias("source_file"))
    overlaps = overlapping_files(sets, lines.join(first, "source_file").select("set", "line"), least_share)
    copies = sets.select("set", F.col("set").alias("other"), F.col("lines").alias("common_lines"))
    earlier = overlaps.unionByName(copies).join(sets.select(F.col("set").alias("other"), F.col("first").alias("earlier")), "other")
    # most common lines first, then the earliest file
    best = F.min(F.struct((-F.col("common_lines")).alias("common"), "earlier"))
    found = files.join(earlier, "set").where("earlier < file").groupBy("source_file", "lines").agg(best.alias("best"))
    common = -F.col("best.common")
    return found.select("source_file", F.col("best.earlier.source_file").alias("repeats_file"), "lines",
                        common.alias("common_lines"), (common / F.col("lines")).alias("share"))


def _measured(rows: DataFrame, *keys: str) -> DataFrame:
    """How often each value of each measure occurs, per carrier and further keys."""
    each = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))
    return rows.select("Carrier", *keys, each).groupBy("Carrier", *keys, "measure", "value").agg(F.count("*").alias("n"))


def landing_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier, landing day and measure, how far landed delays are from the carrier's history.

    The distance of two distributions is largest at a landed value or just before
    one, as history only rises in between.  All sums run over counts per value, so
    the work after the first count doesn't grow with the rows."""
    landed = stored(_measured(landed_flights(read_flight_lines(spark, tables_dir)), "landing_date"), "landed-delays")
    history = _measured(clean_flights(read_flights(spark, tables_dir))).withColumnRenamed("n", "old")
    group = ["Carrier", "measure"]

    def upto(w: Window, n: str) -> Column:
        return F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    # history up to each value that landed on any day
    values = landed.select(*group, "value").distinct().join(history, [*group, "value"], "full").fillna(0, ["old"])
    seen = values.withColumn("old_upto", upto(Window.partitionBy(*group).orderBy("value"), "old")).withColumn(
        "history_rows", F.sum("old").over(Window.partitionBy(*group)))
    day = Window.partitionBy(*group, "landing_date")
    both = landed.join(seen, [*group, "value"]).withColumn("upto", upto(day.orderBy("value"), "n")).withColumn(
        "landed_rows", F.sum("n").over(day))
    share = lambda n, of: F.when(F.col(of) > 0, n / F.col(of))
    gaps = [F.abs(share(F.col("upto") - new, "landed_rows") - share(F.col("old_upto") - old, "history_rows"))
            for new, old in ((F.lit(0), F.lit(0)), (F.col("n"), F.col("old")))]
    report = both.groupBy(*group, "landing_date", "landed_rows", "history_rows").agg(F.max(F.greatest(*gaps)).alias("distance"))
    a, b = F.col("landed_rows"), F.col("history_rows")
    return report.select(
        F.col("Carrier").alias("carrier"), "landing_date", "measure", "landed_rows", "history_rows", "distance",
        F.when(b > 0, F.col("distance") > KS_LEVEL * F.sqrt((a + b) / (a.cast("double") * b))).alias("drifted"))
