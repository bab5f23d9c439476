"""Declared schemas of every layer.

Layers are always read with these schemas instead of inferred ones, so that series ids such as
``0189`` stay text (schema inference would turn a ``serie=0189`` folder into the integer 189) and
an all-empty points array is still read as an array of structs.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POINT = StructType(
    [
        StructField("date_text", StringType()),
        StructField("value_text", StringType()),
    ]
)

POINTS = ArrayType(POINT)

# One landed fetch of one series on one run date, as kept in the landed fetch log.
BRONZE_ENVELOPES = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("series_id", StringType()),
        StructField("run_date", DateType()),
        StructField("source", StringType()),
        StructField("n_points", LongType()),
        StructField("points", POINTS),
        StructField("fetched_at", TimestampType()),
    ]
)

# Envelope rows as read from stored bronze JSON files.
BRONZE = StructType(
    [
        StructField("series_id", StringType()),
        StructField("run_date", DateType()),
        StructField("source", StringType()),
        StructField("n_points", LongType()),
        StructField("points", POINTS),
    ]
)

# Field names inside a stored bronze JSON file and inside an API answer. They are an external
# format, so they keep the names the statistics API and the stored files use.
API_POINT_JSON = StructType(
    [
        StructField("data", StringType()),
        StructField("valor", StringType()),
    ]
)

BRONZE_FILE_JSON = StructType(
    [
        StructField("codigo_serie", StringType()),
        StructField("data_execucao", StringType()),
        StructField("fonte", StringType()),
        StructField("quantidade_pontos", LongType()),
        StructField("dados", ArrayType(API_POINT_JSON)),
    ]
)

POINT_ROWS = StructType(
    [
        StructField("series_id", StringType()),
        StructField("source", StringType()),
        StructField("obs_date", DateType()),
        StructField("value", DoubleType()),
        StructField("run_date", DateType()),
    ]
)

SILVER = POINT_ROWS

# Versions of the observations, with the run dates between which each was current.
VINTAGES = StructType(
    [
        StructField("series_id", StringType()),
        StructField("obs_date", DateType()),
        StructField("valid_from", DateType()),
        StructField("valid_to", DateType()),
        StructField("version", LongType()),
        StructField("value", DoubleType()),
    ]
)

MONTHLY = StructType(
    [
        StructField("series_id", StringType()),
        StructField("month", StringType()),
        StructField("avg_value", DoubleType()),
        StructField("min_value", DoubleType()),
        StructField("max_value", DoubleType()),
        StructField("n_obs", LongType()),
    ]
)

# Valid typed points staged per increment of an incremental refresh.
STAGED_POINTS = StructType(POINT_ROWS.fields + [StructField("increment", StringType())])

# Decisions of the continuous landing, one row per answer.
LANDING_LOG = StructType(
    [
        StructField("series_id", StringType()),
        StructField("run_date", DateType()),
        StructField("requested_at", TimestampType()),
        StructField("response_id", LongType()),
        StructField("usable", BooleanType()),
        StructField("n_points", LongType()),
        StructField("run_month", StringType()),
        StructField("batch_id", LongType()),
    ]
)

# Fetches that an incremental refresh has applied.
LEDGER = StructType(
    [StructField("fetch_id", LongType()), StructField("increment", StringType()), StructField("applied_at", TimestampType())]
)

# Staged merges of an incremental refresh: one row before the layers are overwritten, one after.
MERGE_JOURNAL = StructType([StructField("staged_path", StringType()), StructField("finished", BooleanType())])

# Landings waiting to be applied by an incremental refresh, by increment.
PENDING_FETCHES = StructType([StructField("fetch_id", LongType()), StructField("increment", StringType())])

GOLD = StructType(
    MONTHLY.fields
    + [
        StructField("prev_avg_value", DoubleType()),
        StructField("pct_change", DoubleType()),
    ]
)

SERIES_CATALOG = StructType(
    [
        StructField("series_id", StringType()),
        StructField("name", StringType()),
        StructField("unit", StringType()),
    ]
)

FETCH_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("series_id", StringType()),
        StructField("run_date", DateType()),
        StructField("requested_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

BRONZE_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("body", StringType()),
    ]
)

INGEST_SCHEDULES = StructType(
    [
        StructField("schedule_id", LongType()),
        StructField("run_date", DateType()),
        StructField("series_codes", StringType()),
        StructField("window_days", IntegerType()),
        StructField("url_template", StringType()),
    ]
)

MANIFEST = StructType(
    [
        StructField("series_id", StringType()),
        StructField("run_date", DateType()),
        StructField("status", StringType()),
        StructField("path", StringType()),
        StructField("n_points", LongType()),
    ]
)

# Quarantined points with their raw text and the reason they failed parsing.
REJECTED_POINTS = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("series_id", StringType()),
        StructField("run_date", DateType()),
        StructField("position", IntegerType()),
        StructField("date_text", StringType()),
        StructField("value_text", StringType()),
        StructField("reason", StringType()),
    ]
)
