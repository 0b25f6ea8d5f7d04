"""Access to the stored input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read.
TABLE_NAMES = (
    "observation_log", "weather_stations", "station_registry", "channel_headers",
    "source_files", "raw_documents", "workbook_cells", "vocab_triples",
    "sta_entities", "sta_observations", "metadata_patches", "remote_files",
)


class Tables:
    """Lazily opens ``{root}/{name}.parquet`` for each table a job asks for.

    Reading is lazy: Catalyst prunes columns and pushes filters into each
    scan, so asking for a table costs nothing until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]
