"""Reference SQL (DuckDB dialect) for the CSV jobs in ``tarmac.plans.jobs``:
what each job's output folder holds when read back."""

from tarmac.plans.reports_sql import CLEAN_CTE

CARRIER_EXTRACT_SQL = "SELECT * FROM flights WHERE Carrier = 'DL'"

CLEAN_FLIGHTS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean WHERE Carrier = 'DL'"

CSV_SINK_SQL = "SELECT * FROM flights"

CARRIER_FANOUT_SQL = "SELECT * FROM flights WHERE Carrier IN ('DL', 'AA', 'UA')"
