"""Reference SQL (DuckDB dialect) for the departure status table."""

DEPARTURE_STATUS_UPSERT_SQL = """
SELECT departure_id, reported_at, DayofMonth, DayOfWeek, Carrier, OriginAirportID, DestAirportID, DepDelay
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY departure_id
    ORDER BY reported_at DESC, DepDelay DESC NULLS LAST, DayofMonth DESC NULLS LAST,
             DayOfWeek DESC NULLS LAST, Carrier DESC NULLS LAST, OriginAirportID DESC NULLS LAST,
             DestAirportID DESC NULLS LAST) AS rn
  FROM departure_reports
) WHERE rn = 1
"""

DEPARTURE_STATUS_HISTORY_SQL = """
WITH reports AS (SELECT DISTINCT * FROM departure_reports),
spans AS (
    SELECT departure_id, count(*) AS reports,
           arg_min({'v': DepDelay}, (reported_at, coalesce(DepDelay, -2147483648))).v AS first_dep_delay,
           arg_max({'v': DepDelay}, (reported_at, coalesce(DepDelay, -2147483648))).v AS last_dep_delay
    FROM reports GROUP BY departure_id
)
SELECT *, last_dep_delay::BIGINT - first_dep_delay AS delay_change FROM spans
"""

DELAY_OUTLIERS_SQL = """
WITH clean AS (
    SELECT DISTINCT DayofMonth, DayOfWeek, Carrier, OriginAirportID, DestAirportID, DepDelay, ArrDelay,
           ArrDelay::BIGINT - DepDelay AS change
    FROM flights
    WHERE DayofMonth <= 31 AND DayOfWeek <= 7 AND Carrier IS NOT NULL AND OriginAirportID IS NOT NULL
      AND DestAirportID IS NOT NULL AND DepDelay IS NOT NULL AND ArrDelay IS NOT NULL
), quartiles AS (
    SELECT Carrier, quantile_disc(change, 0.25) AS q1, quantile_disc(change, 0.75) AS q3 FROM clean GROUP BY Carrier
), bounds AS (
    SELECT Carrier, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper FROM quartiles
)
SELECT clean.*, lower, upper FROM clean JOIN bounds USING (Carrier) WHERE change < lower OR change > upper
"""

DEPARTURE_STATUS_AS_OF_SQL = f"""
WITH final AS ({DEPARTURE_STATUS_UPSERT_SQL}),
leads AS (SELECT unnest([60, 30, 10]) AS lead_minutes),
known AS (
    SELECT r.*, lead_minutes, row_number() OVER (
        PARTITION BY r.departure_id, lead_minutes
        ORDER BY r.reported_at DESC, r.DepDelay DESC NULLS LAST) AS place
    FROM departure_reports r JOIN final USING (departure_id), leads
    WHERE r.reported_at <= final.reported_at - to_minutes(lead_minutes)
)
SELECT final.departure_id, lead_minutes, known.reported_at AS known_at, known.DepDelay AS known_dep_delay,
       final.DepDelay AS final_dep_delay, known.DepDelay::BIGINT - final.DepDelay AS error_minutes
FROM final CROSS JOIN leads
LEFT JOIN (SELECT * FROM known WHERE place = 1) known USING (departure_id, lead_minutes)
"""

DEPARTURE_STATUS_INTERVALS_SQL = """
WITH counting AS (
    SELECT * FROM departure_reports QUALIFY row_number() OVER (
        PARTITION BY departure_id, reported_at
        ORDER BY DepDelay DESC NULLS LAST, DayofMonth DESC NULLS LAST, DayOfWeek DESC NULLS LAST, Carrier DESC NULLS LAST,
                 OriginAirportID DESC NULLS LAST, DestAirportID DESC NULLS LAST) = 1
), compared AS (
    SELECT *, row_number() OVER w AS place,
           lag((DayofMonth, DayOfWeek, Carrier, OriginAirportID, DestAirportID, DepDelay)) OVER w
               IS NOT DISTINCT FROM (DayofMonth, DayOfWeek, Carrier, OriginAirportID, DestAirportID, DepDelay) AS same
    FROM counting WINDOW w AS (PARTITION BY departure_id ORDER BY reported_at)
)
SELECT departure_id, reported_at AS valid_from, lead(reported_at) OVER (PARTITION BY departure_id ORDER BY reported_at) AS valid_to,
       DayofMonth, DayOfWeek, Carrier, OriginAirportID, DestAirportID, DepDelay
FROM compared WHERE place = 1 OR NOT same
"""
