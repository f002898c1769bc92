"""Table schemas and column roles of the offense extract.

The raw extract arrives as text-heavy rows: times are month-first 12-hour
strings, keys are slugs that may carry case or space variants.  Cleaning
keeps twelve of the twenty columns and parses the two time columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty columns of the raw offense extract, in table order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("incident_id", T.LongType()),
    ("offense_id", T.LongType()),
    ("offense_code", T.IntegerType()),
    ("offense_code_extension", T.IntegerType()),
    ("offense_type_id", T.StringType()),
    ("offense_category_id", T.StringType()),
    ("first_occurrence_date", T.StringType()),
    ("last_occurrence_date", T.StringType()),
    ("reported_date", T.StringType()),
    ("incident_address", T.StringType()),
    ("geo_x", T.DoubleType()),
    ("geo_y", T.DoubleType()),
    ("geo_lon", T.DoubleType()),
    ("geo_lat", T.DoubleType()),
    ("district_id", T.IntegerType()),
    ("precinct_id", T.IntegerType()),
    ("neighborhood_id", T.StringType()),
    ("is_crime", T.IntegerType()),
    ("is_traffic", T.IntegerType()),
    ("victim_count", T.IntegerType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

# The three text time columns of the raw extract.
TIME_COLUMNS = ["first_occurrence_date", "last_occurrence_date", "reported_date"]

# Columns the cleaning job drops (identifiers, codes and unused text).
CLEAN_DROPPED = [
    "incident_id",
    "offense_id",
    "offense_code",
    "offense_code_extension",
    "last_occurrence_date",
    "incident_address",
    "district_id",
    "precinct_id",
]

# The twelve cleaned columns, in table order, with their cleaned types.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("offense_type_id", T.StringType(), True),
        T.StructField("offense_category_id", T.StringType(), True),
        T.StructField("first_occurrence_date", T.TimestampNTZType(), True),
        T.StructField("reported_date", T.TimestampNTZType(), True),
        T.StructField("geo_x", T.DoubleType(), True),
        T.StructField("geo_y", T.DoubleType(), True),
        T.StructField("geo_lon", T.DoubleType(), True),
        T.StructField("geo_lat", T.DoubleType(), True),
        T.StructField("neighborhood_id", T.StringType(), True),
        T.StructField("is_crime", T.IntegerType(), True),
        T.StructField("is_traffic", T.IntegerType(), True),
        T.StructField("victim_count", T.IntegerType(), True),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Change feed: a revision header followed by the full offense image.
REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType(), True),
        T.StructField("change_type", T.StringType(), True),
        T.StructField("changed_at", T.TimestampNTZType(), True),
    ]
    + list(RAW_SCHEMA.fields)
)

OFFENSE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("offense_type_id", T.StringType(), True),
        T.StructField("offense_type_name", T.StringType(), True),
        T.StructField("offense_code", T.IntegerType(), True),
        T.StructField("offense_code_extension", T.IntegerType(), True),
        T.StructField("offense_category_id", T.StringType(), True),
        T.StructField("offense_category_name", T.StringType(), True),
        T.StructField("is_crime", T.IntegerType(), True),
        T.StructField("is_traffic", T.IntegerType(), True),
    ]
)

NEIGHBORHOODS_SCHEMA = T.StructType(
    [
        T.StructField("neighborhood_id", T.StringType(), True),
        T.StructField("neighborhood_name", T.StringType(), True),
        T.StructField("district_id", T.IntegerType(), True),
        T.StructField("population", T.LongType(), True),
        T.StructField("area_sq_km", T.DoubleType(), True),
    ]
)

# The offense table after ingest: raw columns with parsed times plus the
# partition columns of the month of occurrence.
OFFENSE_SCHEMA = T.StructType(
    [
        T.StructField(n, T.TimestampNTZType() if n in TIME_COLUMNS else t, True)
        for n, t in RAW_FIELDS
    ]
    + [
        T.StructField("occurred_year", T.IntegerType(), True),
        T.StructField("occurred_month", T.IntegerType(), True),
    ]
)

# The current-state table after merging revisions.
CURRENT_SCHEMA = T.StructType(
    [
        T.StructField(n, T.TimestampNTZType() if n in TIME_COLUMNS else t, True)
        for n, t in RAW_FIELDS
    ]
    + [T.StructField("last_revision_id", T.LongType(), True)]
)

# Column roles used by the dashboard operators.
TIME = "first_occurrence_date"
CATEGORY = "offense_category_id"
AREA = "neighborhood_id"
VICTIMS = "victim_count"
LON = "geo_lon"
LAT = "geo_lat"

# The value the cleaning job writes into a missing neighborhood.
NEIGHBORHOOD_FILL = "1"
