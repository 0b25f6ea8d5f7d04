"""Read what the sensor service already holds into tables.

Collections are read page by page (``@iot.nextLink``) on the executors,
split into many scopes so paging runs in parallel: the global collections
(Things, Sensors, ObservedProperties), then per Thing its Locations and
Datastreams (which also gives each child its parent), then per Datastream
its Observations. Each level's scopes come from the level before, as a
DataFrame; nothing is gathered on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.sources.remote import entities_from_pages, observations_from_pages, read_collections


@dataclass
class Snapshot:
    entities: DataFrame       # iot_id, entity_type, parent_iot_id, name, description, body
    observations: DataFrame   # iot_id, datastream_iot_id, phenomenon_time, result_time, result


class IncompleteSnapshot(RuntimeError):
    """Some pages of the service could not be read. What is missing would look
    like entities that the service lacks, and be created again."""


def _complete(pages: DataFrame) -> DataFrame:
    """``pages``, if none of them failed."""
    failed = pages.filter(F.col("error").isNotNull()).select("scope", "page", "error")
    if some := failed.limit(5).collect():
        raise IncompleteSnapshot("; ".join(f"{row.scope}, page {row.page}: {row.error}" for row in some))
    return pages


def _scopes(spark: SparkSession, urls: list[str]) -> DataFrame:
    return spark.createDataFrame([(u,) for u in urls], "scope string")


def _child_scopes(parents: DataFrame, base: str, parent: str, child: str) -> DataFrame:
    return parents.select(F.concat(F.lit(f"{base}/{parent}("), F.col("iot_id").cast("string"),
                                   F.lit(f")/{child}")).alias("scope"))


def observation_scopes(datastreams: DataFrame, base: str, slices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Observation collections to page through: one per Datastream, or, with
    ``slices`` (``[start, end)`` ISO instants), one per Datastream and time
    window, so a Datastream with many observations pages in parallel."""
    whole = _child_scopes(datastreams, base, "Datastreams", "Observations")
    if not slices:
        return whole
    filters = F.array(*[F.lit(f"phenomenonTime ge {start} and phenomenonTime lt {end}") for start, end in slices])
    return (whole.select("scope", F.explode(filters).alias("window"))
            .select(F.concat(F.col("scope"), F.lit("?$filter="), F.url_encode("window")).alias("scope")))


def read_snapshot(spark: SparkSession, base_url: str, transport, partitions: int = 16,
                  slices: list[tuple[str, str]] | None = None) -> Snapshot:
    """Entities and observations of the service at ``base_url``; ``slices``
    splits each Datastream's observations into time windows. Raises
    :class:`IncompleteSnapshot` if a page cannot be read."""
    base = base_url.rstrip("/")
    top = _complete(read_collections(
        spark, _scopes(spark, [f"{base}/Things", f"{base}/Sensors", f"{base}/ObservedProperties"]), transport, partitions))
    things = entities_from_pages(top.filter(F.col("scope").endswith("/Things")), "Thing")
    sensors = entities_from_pages(top.filter(F.col("scope").endswith("/Sensors")), "Sensor")
    props = entities_from_pages(top.filter(F.col("scope").endswith("/ObservedProperties")), "ObservedProperty")
    children = _complete(read_collections(
        spark, _child_scopes(things, base, "Things", "Locations")
        .unionByName(_child_scopes(things, base, "Things", "Datastreams")), transport, partitions))
    locations = entities_from_pages(children.filter(F.col("scope").endswith("/Locations")), "Location", "thing")
    datastreams = entities_from_pages(children.filter(F.col("scope").endswith("/Datastreams")), "Datastream", "thing")
    obs_pages = _complete(read_collections(spark, observation_scopes(datastreams, base, slices), transport, partitions))
    entities = things.unionByName(locations).unionByName(sensors).unionByName(props).unionByName(datastreams)
    return Snapshot(entities, observations_from_pages(obs_pages))
