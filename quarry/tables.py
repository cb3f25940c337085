"""Access to the landed source tables and their column lists."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

# The 23 columns of the taxi trip fact, in table order.
TRIP_COLUMNS = [
    "date_id", "medallion_id", "hackney_license_id", "pickup_time_id", "dropoff_time_id",
    "pickup_geography_id", "dropoff_geography_id", "pickup_latitude", "pickup_longitude",
    "pickup_lat_long", "dropoff_latitude", "dropoff_longitude", "dropoff_lat_long",
    "passenger_count", "trip_duration_seconds", "trip_distance_miles", "payment_type",
    "fare_amount", "surcharge_amount", "tax_amount", "tip_amount", "tolls_amount", "total_amount",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_path(data_dir: str, name: str) -> str:
    """Absolute location of a landed table, for registering catalog tables over it."""
    base = data_dir.rstrip("/")
    if not re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", base):
        base = os.path.abspath(base)
    return f"{base}/{name}.parquet"
