"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension-sized sides (airport lists, per-carrier model tables) stay far
# below this; anything larger falls back to a shuffle join.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 256 << 20


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast when it holds at most ``max_rows`` rows
    and, written as text, ``BROADCAST_MAX_BYTES``.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large; in that case the plain DataFrame is
    returned and Spark (with AQE) picks a shuffle join.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), size).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= BROADCAST_MAX_BYTES else df
