"""Reference SQL (DuckDB dialect) for the checks of landed files: every pair of files, every value."""

from tarmac.plans.reports_sql import CLEAN_CTE

_FIELDS = ("DayofMonth", "DayOfWeek", "Carrier", "OriginAirportID", "DestAirportID", "DepDelay", "ArrDelay")
_NUMBERS = [f for f in _FIELDS if f != "Carrier"]

RESENT_FILE_REPORT_SQL = f"""
WITH lines AS (
    SELECT DISTINCT source_file, md5(to_json([{', '.join(_FIELDS)}])::VARCHAR) AS line FROM flight_lines
), files AS (
    SELECT source_file, min(landed_at) AS landed_at, any_value(lines) AS lines
    FROM flight_lines JOIN (SELECT source_file, count(*) AS lines FROM lines GROUP BY 1) USING (source_file) GROUP BY 1
), pairs AS (
    SELECT a.source_file, b.source_file AS repeats_file, count(*) AS common_lines
    FROM lines a JOIN lines b USING (line) GROUP BY 1, 2
), ranked AS (
    SELECT f.source_file, repeats_file, f.lines, common_lines, row_number() OVER (
        PARTITION BY f.source_file ORDER BY common_lines DESC, e.landed_at, e.source_file) AS place
    FROM pairs JOIN files f USING (source_file) JOIN files e ON e.source_file = repeats_file
    WHERE (e.landed_at, e.source_file) < (f.landed_at, f.source_file) AND common_lines >= 0.5 * f.lines
)
SELECT source_file, repeats_file, lines, common_lines, common_lines / lines AS share FROM ranked WHERE place = 1
"""

_TRIMMED = {f: f"nullif(trim({f}, ' ' || chr(9) || chr(160)), '')" for f in _FIELDS}
_READ = ", ".join(
    f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END AS {f}" if f in _NUMBERS else f"{t} AS {f}"
    for f, t in _TRIMMED.items())

# a line with an unreadable number has a null there, and goes with the incomplete ones
LANDED_CTE = f"""landed AS (
    SELECT {', '.join(_FIELDS)}, min(landed_at)::DATE AS landing_date
    FROM (SELECT {_READ}, landed_at FROM flight_lines)
    WHERE {' AND '.join(f'{f} IS NOT NULL' for f in _FIELDS)} AND DayofMonth <= 31 AND DayOfWeek <= 7
    GROUP BY ALL
)"""

LANDING_DRIFT_REPORT_SQL = f"""
WITH {CLEAN_CTE}, {LANDED_CTE},
new AS (UNPIVOT (SELECT Carrier, landing_date, DepDelay, ArrDelay FROM landed) ON DepDelay, ArrDelay INTO NAME measure VALUE v),
old AS (UNPIVOT (SELECT Carrier, DepDelay, ArrDelay FROM clean) ON DepDelay, ArrDelay INTO NAME measure VALUE v),
points AS (SELECT DISTINCT Carrier, measure, v FROM (SELECT Carrier, measure, v FROM new UNION ALL SELECT * FROM old)),
old_upto AS (
    SELECT p.*, (SELECT count(*) FROM old o WHERE o.Carrier = p.Carrier AND o.measure = p.measure AND o.v <= p.v) AS n FROM points p
), sizes AS (SELECT Carrier, landing_date, measure, count(*) AS landed_rows FROM new GROUP BY ALL),
histories AS (SELECT Carrier, measure, count(*) AS history_rows FROM old GROUP BY ALL),
new_upto AS (
    SELECT s.*, p.v, p.n AS old_n,
           (SELECT count(*) FROM new w WHERE w.Carrier = s.Carrier AND w.landing_date = s.landing_date AND w.measure = s.measure
            AND w.v <= p.v) AS n
    FROM sizes s JOIN old_upto p USING (Carrier, measure)
), distances AS (
    SELECT Carrier AS carrier, landing_date, measure, landed_rows, coalesce(history_rows, 0) AS history_rows,
           max(abs(n / landed_rows - old_n / history_rows)) AS distance
    FROM new_upto LEFT JOIN histories USING (Carrier, measure) GROUP BY ALL
)
SELECT *, distance > 1.358 * sqrt((landed_rows + history_rows) / (landed_rows * history_rows::DOUBLE)) AS drifted FROM distances
"""
