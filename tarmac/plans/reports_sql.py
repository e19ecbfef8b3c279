"""Reference SQL (DuckDB dialect) for the reports in ``tarmac.plans.reports``.

Each constant is a self-contained query over views named ``flights``,
``flight_lines`` and ``airports``; the test suite runs it in DuckDB over the
same Parquet files and compares the result with the Spark job.
"""

from __future__ import annotations

_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL"
    for c in ("DayofMonth", "DayOfWeek", "Carrier", "OriginAirportID", "DestAirportID", "DepDelay", "ArrDelay")
)
_IN_RANGE = "DayofMonth <= 31 AND DayOfWeek <= 7"
_FEATURES = ("DayofMonth", "DayOfWeek", "OriginAirportID", "DestAirportID", "DepDelay")
_INT_FIELDS = ("DayofMonth", "DayOfWeek", "OriginAirportID", "DestAirportID", "DepDelay", "ArrDelay")

# Cleaned rows of every carrier.
CLEAN_CTE = f"clean AS (SELECT DISTINCT * FROM flights WHERE {_COMPLETE} AND {_IN_RANGE})"

# Cleaned rows with the seeded key, holdout flag and fold.
KEYED_CTE = (
    CLEAN_CTE
    + """, keyed0 AS (
  SELECT *, md5(concat_ws('|', '42', DayofMonth, DayOfWeek, Carrier, OriginAirportID,
                          DestAirportID, DepDelay, ArrDelay)) AS row_key
  FROM clean
), keyed AS (
  SELECT *, CAST(('0x' || substr(row_key, 1, 8)) AS BIGINT) % 100 < 20 AS is_test,
         CASE WHEN NOT (CAST(('0x' || substr(row_key, 1, 8)) AS BIGINT) % 100 < 20)
              THEN CAST(CAST(('0x' || substr(row_key, 9, 8)) AS BIGINT) % 5 AS INTEGER) END AS fold
  FROM keyed0
)"""
)


def pearson_sql(x: str, y: str = "ArrDelay") -> str:
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 "
        f"THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END"
    )


def _trimmed(c: str) -> str:
    return f"NULLIF(trim({c}, ' ' || chr(9) || chr(160)), '')"


def _strict_int(c: str) -> str:
    t = _trimmed(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _bad(c: str) -> str:
    return f"({_trimmed(c)} IS NOT NULL AND ({_strict_int(c)}) IS NULL)"


CARRIER_FILTER_SQL = "SELECT * FROM flights WHERE Carrier = 'DL'"

DROP_MISSING_SQL = f"SELECT * FROM flights WHERE {_COMPLETE}"

RANGE_FILTER_SQL = f"SELECT * FROM flights WHERE {_IN_RANGE}"

DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM flights"

FEATURE_PROJECTION_SQL = (
    f"WITH {CLEAN_CTE} SELECT OriginAirportID, DestAirportID, DepDelay, ArrDelay FROM clean WHERE Carrier = 'DL'"
)

FEATURE_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST(regr_count(ArrDelay, {f}) AS BIGINT) AS n, {pearson_sql(f)} AS r FROM flights"
    for f in _FEATURES
)

CORRELATION_REPORT_SQL = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {pearson_sql(f)} AS r FROM clean WHERE Carrier = 'DL'" for f in _FEATURES
)

CORRELATION_BY_CARRIER_SQL = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(
    f"SELECT Carrier AS carrier, '{f}' AS feature, CAST(count(*) AS BIGINT) AS n, {pearson_sql(f)} AS r "
    f"FROM clean GROUP BY Carrier"
    for f in _FEATURES
)

FEATURE_SELECTION_SQL = (
    f"WITH {CLEAN_CTE}, c AS ("
    + " UNION ALL ".join(f"SELECT '{f}' AS feature, {pearson_sql(f)} AS r FROM clean WHERE Carrier = 'DL'" for f in _FEATURES)
    + ") SELECT feature, r, CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS rank, "
    "row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature) <= 3 AS selected FROM c"
)

TRAIN_TEST_SPLIT_SQL = (
    f"WITH {KEYED_CTE} SELECT DayofMonth, DayOfWeek, Carrier, OriginAirportID, DestAirportID, DepDelay, "
    "ArrDelay, row_key, is_test, fold FROM keyed WHERE Carrier = 'DL'"
)

SPLIT_SUMMARY_SQL = (
    f"WITH {KEYED_CTE} SELECT Carrier AS carrier, is_test, fold, CAST(count(*) AS BIGINT) AS rows "
    "FROM keyed GROUP BY Carrier, is_test, fold"
)

REGRESSION_METRICS_SQL = (
    f"WITH {CLEAN_CTE} SELECT Carrier AS carrier, CAST(count(*) AS BIGINT) AS n, "
    "avg(power(CAST(ArrDelay AS DOUBLE) - CAST(DepDelay AS DOUBLE), 2)) AS mse, "
    "sqrt(avg(power(CAST(ArrDelay AS DOUBLE) - CAST(DepDelay AS DOUBLE), 2))) AS rmse "
    "FROM clean GROUP BY Carrier"
)

CLEANING_FUNNEL_SQL = f"""
WITH d AS (
  SELECT DayofMonth, DayOfWeek, Carrier, OriginAirportID, DestAirportID, DepDelay, ArrDelay,
         count(*) AS copies
  FROM flights GROUP BY ALL
)
SELECT Carrier AS carrier, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(count(*) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS n_complete,
       CAST(count(*) FILTER (WHERE {_COMPLETE} AND {_IN_RANGE}) AS BIGINT) AS n_in_range
FROM d GROUP BY Carrier
"""

CARRIER_COUNTS_SQL = f"""
WITH d AS (
  SELECT DayofMonth, DayOfWeek, Carrier, OriginAirportID, DestAirportID, DepDelay, ArrDelay,
         count(*) AS copies
  FROM flights GROUP BY ALL
)
SELECT Carrier AS carrier, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {_COMPLETE} AND {_IN_RANGE}) AS BIGINT) AS clean_rows
FROM d GROUP BY Carrier
"""

_RULES = {
    "DayofMonth": "NOT (DayofMonth BETWEEN 1 AND 31)",
    "DayOfWeek": "NOT (DayOfWeek BETWEEN 1 AND 7)",
    "Carrier": "NOT regexp_full_match(Carrier, '[A-Z0-9]{2}')",
    "OriginAirportID": "OriginAirportID NOT IN (SELECT airport_id FROM airports)",
    "DestAirportID": "DestAirportID NOT IN (SELECT airport_id FROM airports)",
    "DepDelay": "FALSE",
    "ArrDelay": "FALSE",
}

DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {rule}) AS BIGINT) AS invalid FROM flights"
    for c, rule in _RULES.items()
)

UNKNOWN_AIRPORT_IDS_SQL = """
WITH u AS (
  SELECT OriginAirportID AS airport_id, 1 AS o, 0 AS d FROM flights
  UNION ALL
  SELECT DestAirportID AS airport_id, 0 AS o, 1 AS d FROM flights
)
SELECT CAST(airport_id AS INTEGER) AS airport_id, CAST(sum(o) AS BIGINT) AS as_origin,
       CAST(sum(d) AS BIGINT) AS as_dest
FROM u
WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT airport_id FROM airports)
GROUP BY airport_id
"""

TYPED_LINE_FIELDS = ", ".join(
    [f"{_strict_int(c)} AS {c}" for c in ("DayofMonth", "DayOfWeek")]
    + [f"{_trimmed('Carrier')} AS Carrier"]
    + [f"{_strict_int(c)} AS {c}" for c in ("OriginAirportID", "DestAirportID", "DepDelay", "ArrDelay")]
)
ANY_BAD_FIELD = " OR ".join(_bad(c) for c in _INT_FIELDS)
_FIRST_BAD = "CASE " + " ".join(f"WHEN {_bad(c)} THEN '{c}'" for c in _INT_FIELDS) + " END"
_FIRST_BAD_RAW = "CASE " + " ".join(f"WHEN {_bad(c)} THEN {c}" for c in _INT_FIELDS) + " END"

NORMALIZE_FIELDS_SQL = f"SELECT source_file, line_no, {TYPED_LINE_FIELDS} FROM flight_lines"

FLIGHTS_CSV_INGEST_SQL = f"SELECT source_file, line_no, {TYPED_LINE_FIELDS} FROM flight_lines WHERE NOT ({ANY_BAD_FIELD})"

LINE_QUARANTINE_SQL = (
    f"SELECT source_file, line_no, {_FIRST_BAD} AS field, {_FIRST_BAD_RAW} AS raw_value "
    f"FROM flight_lines WHERE {ANY_BAD_FIELD}"
)

LANDING_FILE_REPORT_SQL = (
    "SELECT source_file, max(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS lines, "
    f"CAST(count(*) FILTER (WHERE NOT ({ANY_BAD_FIELD})) AS BIGINT) AS good, "
    f"CAST(count(*) FILTER (WHERE {ANY_BAD_FIELD}) AS BIGINT) AS bad "
    "FROM flight_lines GROUP BY source_file"
)

BAD_FIELD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, CAST(count(*) FILTER (WHERE {_bad(c)}) AS BIGINT) AS bad_lines, "
    f"CAST(count(*) FILTER (WHERE {_trimmed(c)} IS NULL) AS BIGINT) AS empty_lines FROM flight_lines"
    for c in _INT_FIELDS
)

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH good AS (
  SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS ld, {_strict_int('DayofMonth')} AS dom
  FROM flight_lines WHERE NOT ({ANY_BAD_FIELD})
), dated AS (
  SELECT ld,
    CASE
      WHEN dom <= day(ld) THEN make_date(year(ld), month(ld), dom)
      WHEN dom <= day(last_day(date_trunc('month', ld) - INTERVAL 1 MONTH))
        THEN CAST(date_trunc('month', ld) - INTERVAL 1 MONTH + (dom - 1) * INTERVAL 1 DAY AS DATE)
      ELSE CAST(date_trunc('month', ld) - INTERVAL 2 MONTH + (dom - 1) * INTERVAL 1 DAY AS DATE)
    END AS fd
  FROM good WHERE dom BETWEEN 1 AND 31
)
SELECT ld AS landing_date, CAST(ld - fd AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS lines
FROM dated GROUP BY ALL
"""

ROUTE_DELAY_PROFILE_SQL = f"""
WITH {CLEAN_CTE}, r AS (
  SELECT Carrier, OriginAirportID, DestAirportID, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay,
         min(ArrDelay) AS min_arr_delay, max(ArrDelay) AS max_arr_delay, avg(DepDelay) AS mean_dep_delay
  FROM clean GROUP BY ALL
)
SELECT r.Carrier AS carrier, r.OriginAirportID AS origin_airport_id, r.DestAirportID AS dest_airport_id,
       trim(o.city) AS origin_city, trim(d.city) AS dest_city, CAST(r.flights AS BIGINT) AS flights,
       r.mean_arr_delay, r.min_arr_delay, r.max_arr_delay, r.mean_dep_delay
FROM r LEFT JOIN airports o ON o.airport_id = r.OriginAirportID
       LEFT JOIN airports d ON d.airport_id = r.DestAirportID
"""

CARRIER_DELAY_SUMMARY_SQL = f"""
WITH {CLEAN_CTE}
SELECT Carrier AS carrier, CAST(count(*) AS BIGINT) AS flights, avg(DepDelay) AS mean_dep_delay,
       avg(ArrDelay) AS mean_arr_delay, avg(CASE WHEN ArrDelay > 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM clean GROUP BY Carrier
"""
