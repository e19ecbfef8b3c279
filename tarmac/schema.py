"""Column names, schemas and modelling constants shared by every job."""

from pyspark.sql import types as T

# The seven columns of a flight record, in file order.  Note the spelling:
# "DayofMonth" has a lower-case "o", "DayOfWeek" an upper-case one.
FLIGHT_COLUMNS = (
    "DayofMonth",
    "DayOfWeek",
    "Carrier",
    "OriginAirportID",
    "DestAirportID",
    "DepDelay",
    "ArrDelay",
)

INT_FLIGHT_COLUMNS = tuple(c for c in FLIGHT_COLUMNS if c != "Carrier")

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c == "Carrier" else T.IntegerType(), True)
        for c in FLIGHT_COLUMNS
    ]
)

# The same seven fields as raw text, the declared schema of landed CSV files
# before strict parsing.
RAW_FLIGHT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FLIGHT_COLUMNS])

AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("airport_id", T.IntegerType(), False),
        T.StructField("city", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)

# Features whose correlation with the label is reported, and the label.
CANDIDATE_FEATURES = ("DayofMonth", "DayOfWeek", "OriginAirportID", "DestAirportID", "DepDelay")
LABEL = "ArrDelay"

# The three model features used by both model families.
MODEL_FEATURES = ("OriginAirportID", "DestAirportID", "DepDelay")

# Cleaning keeps days up to these inclusive upper bounds; there is no lower bound.
DEFAULT_DAY_BOUNDS = {"DayofMonth": (None, 31), "DayOfWeek": (None, 7)}

# Seed text mixed into the row hash that assigns holdout rows and folds.
SPLIT_SEED = "42"
# A row is a holdout (test) row when the first 8 hex digits of its key, as an
# integer, modulo 100 are below this percentage.
TEST_PERCENT = 20
N_FOLDS = 5

# Hyper-parameter grids: neighbour counts for KNN, total degrees for polynomials.
KNN_GRID = (3, 5, 7, 9, 11)
POLY_DEGREES = (1, 2, 3, 4, 5)

DEFAULT_CARRIER = "DL"
DEFAULT_FANOUT_CARRIERS = ("DL", "AA", "UA")
