"""Fixed schemas and readers of the four input tables.

The flights table arrives as raw landing data: a leg (``LEG_ID``) may be
delivered more than once, and a later ``LOADED_AT`` revises it. Missing
measures may be NULL or NaN. Readers apply a fixed schema and turn NaN into
NULL; de-duplication lives in :mod:`flightlens.operators.legs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.functions.columns import nan_to_null

# Flights columns in table order, with their Spark types.
FLIGHT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("LEG_ID", T.LongType()),
    ("FL_DATE", T.DateType()),
    ("OP_CARRIER", T.StringType()),
    ("OP_CARRIER_FL_NUM", T.IntegerType()),
    ("ORIGIN", T.StringType()),
    ("DEST", T.StringType()),
    ("CRS_DEP_TIME", T.DoubleType()),
    ("DEP_TIME", T.DoubleType()),
    ("DEP_DELAY", T.DoubleType()),
    ("TAXI_OUT", T.DoubleType()),
    ("WHEELS_OFF", T.DoubleType()),
    ("WHEELS_ON", T.DoubleType()),
    ("TAXI_IN", T.DoubleType()),
    ("CRS_ARR_TIME", T.DoubleType()),
    ("ARR_TIME", T.DoubleType()),
    ("ARR_DELAY", T.DoubleType()),
    ("CANCELLED", T.DoubleType()),
    ("CANCELLATION_CODE", T.StringType()),
    ("DIVERTED", T.DoubleType()),
    ("CRS_ELAPSED_TIME", T.DoubleType()),
    ("ACTUAL_ELAPSED_TIME", T.DoubleType()),
    ("AIR_TIME", T.DoubleType()),
    ("DISTANCE", T.DoubleType()),
    ("CARRIER_DELAY", T.DoubleType()),
    ("WEATHER_DELAY", T.DoubleType()),
    ("NAS_DELAY", T.DoubleType()),
    ("SECURITY_DELAY", T.DoubleType()),
    ("LATE_AIRCRAFT_DELAY", T.DoubleType()),
    ("LOADED_AT", T.TimestampType()),
]

FLIGHTS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_COLUMNS])
FLIGHT_NAMES = [n for n, _ in FLIGHT_COLUMNS]
DOUBLE_COLUMNS = [n for n, t in FLIGHT_COLUMNS if isinstance(t, T.DoubleType)]

# The five delay-cause columns, in table order.
CAUSE_COLUMNS = ["CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY",
                 "LATE_AIRCRAFT_DELAY"]

AIRPORTS_SCHEMA = T.StructType([
    T.StructField("AIRPORT_ID", T.LongType()),
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("NAME", T.StringType()),
    T.StructField("TYPE", T.StringType()),
    T.StructField("MUNICIPALITY", T.StringType()),
    T.StructField("LATITUDE", T.DoubleType()),
    T.StructField("LONGITUDE", T.DoubleType()),
    T.StructField("ISO_COUNTRY", T.StringType()),
    T.StructField("ISO_REGION", T.StringType()),
])

CARRIERS_SCHEMA = T.StructType([
    T.StructField("CODE", T.StringType()),
    T.StructField("NAME", T.StringType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("REQUEST_ID", T.LongType()),
    T.StructField("RECEIVED_AT", T.TimestampType()),
    T.StructField("CHANNEL", T.StringType()),
    T.StructField("BODY", T.StringType()),
])


def clean_flights(df: DataFrame) -> DataFrame:
    """Project to the fixed flights columns with NaN turned into NULL."""
    return df.select(*[
        nan_to_null(F.col(n)).alias(n) if n in DOUBLE_COLUMNS else F.col(n).cast(t).alias(n)
        for n, t in FLIGHT_COLUMNS
    ])


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed flights (Parquet) under the fixed schema, NaN read as NULL.

    Every version of every leg is returned; see
    :func:`flightlens.operators.legs.current_legs` for the latest versions.
    A fixed schema would silently read an absent column as NULL, so the
    stored columns (from the file footers) are checked first.
    """
    stored = set(spark.read.parquet(path).columns)
    missing = [n for n in FLIGHT_NAMES if n not in stored]
    if missing:
        raise ValueError(f"flights at {path} lack columns {missing}")
    return clean_flights(spark.read.schema(FLIGHTS_SCHEMA).parquet(path))


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Scan the airport sites table."""
    return spark.read.schema(AIRPORTS_SCHEMA).parquet(path)


def read_carriers(spark: SparkSession, path: str) -> DataFrame:
    """Scan the carrier code to name table."""
    return spark.read.schema(CARRIERS_SCHEMA).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw scoring requests (JSON text bodies)."""
    return spark.read.schema(REQUESTS_SCHEMA).parquet(path)
