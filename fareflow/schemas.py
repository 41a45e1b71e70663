"""Declared schemas and column names of the taxi-trip tables.

Raw files are always read with these schemas: inference is slow on large
inputs and types an all-null column as text, which would make the numeric
fills skip it.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
TS = T.TimestampNTZType()

# Raw green trip file, in file order: text times, doubles for every amount.
GREEN_RAW_SCHEMA = T.StructType([
    T.StructField("vendor", S),
    T.StructField("lpep_pickup_datetime", S),
    T.StructField("lpep_dropoff_datetime", S),
    T.StructField("store_and_fwd_flag", S),
    T.StructField("rate_type", S),
    T.StructField("pu_location", S),
    T.StructField("do_location", S),
    T.StructField("passenger_count", D),
    T.StructField("trip_distance", D),
    T.StructField("fare_amount", D),
    T.StructField("extra", D),
    T.StructField("mta_tax", D),
    T.StructField("tip_amount", D),
    T.StructField("tolls_amount", D),
    T.StructField("ehail_fee", D),
    T.StructField("improvement_surcharge", D),
    T.StructField("total_amount", D),
    T.StructField("payment_type", S),
    T.StructField("trip_type", S),
    T.StructField("congestion_surcharge", D),
])

# Green-specific renames applied after lower-casing and replacing spaces.
GREEN_RENAMES = {
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "store_and_fwd_flag": "store_and_fwd",
}

GREEN_COLUMNS = [
    "vendor", "pickup_datetime", "dropoff_datetime", "store_and_fwd", "rate_type",
    "pu_location", "do_location", "passenger_count", "trip_distance", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]
GREEN_TIMES = ["pickup_datetime", "dropoff_datetime"]
GREEN_TEXT = ["vendor", "store_and_fwd", "rate_type", "pu_location", "do_location",
              "payment_type", "trip_type"]
GREEN_DOUBLES = [c for c in GREEN_COLUMNS if c not in GREEN_TEXT and c not in GREEN_TIMES]

# Amounts that refunds negate; the cleaning takes their absolute value.
GREEN_SIGNED_AMOUNTS = ["fare_amount", "total_amount", "tolls_amount", "tip_amount",
                        "mta_tax", "extra", "improvement_surcharge"]
# Columns whose nulls mean "nothing charged".
GREEN_ZERO_FILL = ["ehail_fee", "extra", "congestion_surcharge"]
# Amounts whose positive outliers are replaced by the positive mean.
GREEN_OUTLIER_AMOUNTS = ["tolls_amount", "tip_amount", "fare_amount", "total_amount"]
# Categorical columns stored as dense codes, with the lookup table to decode them.
GREEN_CODED = ["trip_type", "payment_type", "rate_type"]
# The six parts that make up a total, in the order the consistency check adds them.
TOTAL_PARTS = ["extra", "fare_amount", "improvement_surcharge", "tolls_amount",
               "tip_amount", "mta_tax"]

GREEN_CLEAN_COLUMNS = GREEN_COLUMNS + [
    "week_number", "date_range", "pu_latitude", "pu_longitude", "do_latitude",
    "do_longitude", "trip_duration", "is_morning_trip", "is_weekend_trip",
]
COORDINATE_COLUMNS = ["pu_latitude", "pu_longitude", "do_latitude", "do_longitude"]

# Raw yellow trip file (Parquet): mixed-case names, typed times.
YELLOW_RAW_SCHEMA = T.StructType([
    T.StructField("Vendor", S),
    T.StructField("tpep_pickup_datetime", TS),
    T.StructField("tpep_dropoff_datetime", TS),
    T.StructField("Passenger_Count", T.IntegerType()),
    T.StructField("Trip_Distance", D),
    T.StructField("Rate_Type", S),
    T.StructField("Store_And_Fwd_Flag", S),
    T.StructField("PU_Location", S),
    T.StructField("DO_Location", S),
    T.StructField("Payment_Type", S),
    T.StructField("Fare_Amount", D),
    T.StructField("Extra", D),
    T.StructField("MTA_Tax", D),
    T.StructField("Tip_Amount", D),
    T.StructField("Tolls_Amount", D),
    T.StructField("Improvement_Surcharge", D),
    T.StructField("Total_Amount", D),
])
YELLOW_COLUMNS = [f.name.lower() for f in YELLOW_RAW_SCHEMA.fields]
# A trip sent twice keeps its times, locations and distance.
YELLOW_TRIP_KEY = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "pu_location",
                   "do_location", "trip_distance"]
YELLOW_TEXT = ["vendor", "rate_type", "store_and_fwd_flag", "pu_location",
               "do_location", "payment_type"]

GAZETTEER_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("location", S),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
])
LOCATION_CACHE_SCHEMA = T.StructType([
    T.StructField("location", S),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
    T.StructField("cached_at", TS),
])
LOOKUP_SCHEMA = T.StructType([
    T.StructField("feature_name", S),
    T.StructField("old_value", S),
    T.StructField("new_value", T.LongType()),
])

# Time format of the green text times.
GREEN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
