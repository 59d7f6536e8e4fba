"""Declared schemas and column lists of the price and station tables."""

from pyspark.sql.types import (
    LongType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The three fuels reported per price row, in the order of the source files.
FUELS = ("diesel", "e5", "e10")

# Daily price file layout: eight columns bound by position.
PRICE_FILE_SCHEMA = StructType(
    [
        StructField("date", TimestampType(), True),
        StructField("station_uuid", StringType(), True),
        StructField("diesel", DoubleType(), True),
        StructField("e5", DoubleType(), True),
        StructField("e10", DoubleType(), True),
        StructField("diesel_change", IntegerType(), True),
        StructField("e5_change", IntegerType(), True),
        StructField("e10_change", IntegerType(), True),
    ]
)

# Price reports as stored: the file columns plus the day of the carrying file.
PRICE_SCHEMA = StructType(PRICE_FILE_SCHEMA.fields + [StructField("file_day", DateType(), True)])
PRICE_COLUMNS = [f.name for f in PRICE_SCHEMA.fields]

# Text columns of a daily station file, bound by header name.
STATION_TEXT_COLUMNS = [
    "uuid",
    "name",
    "brand",
    "street",
    "house_number",
    "post_code",
    "city",
    "latitude",
    "longitude",
    "first_active",
    "openingtimes_json",
]

STATION_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in STATION_TEXT_COLUMNS[:9]]
    + [
        StructField("first_active", TimestampType(), True),
        StructField("openingtimes_json", StringType(), True),
        StructField("day", DateType(), True),
    ]
)
STATION_COLUMNS = [f.name for f in STATION_SCHEMA.fields]

# Attributes that describe a station and whose changes make its history.
STATION_ATTRIBUTES = [
    "name",
    "brand",
    "street",
    "house_number",
    "post_code",
    "city",
    "latitude",
    "longitude",
]

FETCH_LOG_SCHEMA = StructType(
    [
        StructField("attempt_id", LongType(), True),
        StructField("kind", StringType(), True),
        StructField("day", DateType(), True),
        StructField("url", StringType(), True),
        StructField("attempt", IntegerType(), True),
        StructField("started_at", TimestampType(), True),
        StructField("status_code", IntegerType(), True),
        StructField("bytes", LongType(), True),
        StructField("error", StringType(), True),
    ]
)

# Raw landed CSV lines, one row per line of a daily file.
LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("path", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("line", StringType(), True),
    ]
)
