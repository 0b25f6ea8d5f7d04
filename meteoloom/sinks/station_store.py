"""The stored metadata record of every station.

A run adds stations that are not stored yet and leaves the others as they are,
so edits made by hand last. Only with ``overwrite`` are found stations replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoloom import paths
from meteoloom.session import fresh_dir

STATION = ["provider", "station_key"]


def store_stations(spark: SparkSession, found: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Add the ``found`` stations (one row each) to the table at ``path`` and
    return the table."""
    if not paths.exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        found.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    stored = spark.read.parquet(path)
    kept = stored.join(found.select(*STATION), STATION, "left_anti") if overwrite else stored
    added = found if overwrite else found.join(stored.select(*STATION), STATION, "left_anti")
    staging = fresh_dir(spark, "station-merge")
    kept.unionByName(added).write.parquet(staging)
    try:
        spark.read.parquet(staging).write.mode("overwrite").parquet(path)
    finally:
        paths.delete(spark, staging)
    return spark.read.schema(found.schema).parquet(path)
