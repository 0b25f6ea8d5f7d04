"""Station metadata discovered from fetched files and pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoloom.functions import profiles
from meteoloom.sources import bulletin, logger, portal, workbook

STATION = ("provider", "station_key")


def latest_logger_info(docs: DataFrame, provider: str) -> DataFrame:
    """Logger details of each station's last whole file (greatest
    fetched_at, then doc_id)."""
    ld = logger.logger_documents(docs, (provider,)).filter(F.col("whole"))
    fields = logger._header(1)
    info = ld.select(*STATION, "fetched_at", "doc_id", fields.alias("f"))
    best = F.max(F.struct("fetched_at", "doc_id", "f")).alias("b")
    return (info.groupBy(*STATION).agg(best)
            .select(*STATION,
                    F.try_element_at("b.f", F.lit(2)).alias("station_name"),
                    F.try_element_at("b.f", F.lit(3)).alias("logger_model"),
                    F.try_element_at("b.f", F.lit(4)).alias("serial_number"),
                    F.try_element_at("b.f", F.lit(6)).alias("program")))


def rollup_station_attributes(docs: DataFrame) -> DataFrame:
    """Logger and archive station details, the last file winning."""
    return latest_logger_info(docs, profiles.TOA5).unionByName(latest_logger_info(docs, profiles.ARCHIVE))


def merged_channels(docs: DataFrame, provider: str, file_order: str) -> DataFrame:
    """A station's channels across its files: the first occurrence of a name
    wins, ordered by file then column; ``ordinal`` counts from 0.

    ``file_order`` is ``"first_fetch"`` (files by their earliest fetch) or
    ``"uri"``.
    """
    ch = logger.toa5_channels(docs).filter((F.col("provider") == provider)
                                           & (F.col("name") != profiles.TIMESTAMP_COLUMN) & (F.col("name") != ""))
    if file_order == "first_fetch":
        firsts = ch.groupBy("uri").agg(F.min("fetched_at").alias("file_key"))
        ch = ch.join(firsts, "uri")
        key = F.struct("file_key", "uri")
    else:
        key = F.struct("uri")
    first = (ch.groupBy(*STATION, "name")
             .agg(F.min(F.struct(key.alias("k"), "ordinal", "units", "process")).alias("f")))
    ranked = (first.groupBy(*STATION)
              .agg(F.array_sort(F.collect_list(F.struct(F.col("f.k").alias("k"), F.col("f.ordinal").alias("o"), "name",
                                                         F.col("f.units").alias("units"),
                                                         F.col("f.process").alias("process")))).alias("chs"))
              .select(*STATION, F.posexplode("chs").alias("ordinal", "c")))
    return ranked.select(*STATION, F.col("ordinal").cast("int"), F.col("c.name").alias("channel"),
                         "c.units", "c.process")


def discover_logger_metadata(docs: DataFrame) -> DataFrame:
    """Live logger stations: ordered distinct channels and the details of the
    last file."""
    ch = merged_channels(docs, profiles.TOA5, "first_fetch")
    info = latest_logger_info(docs, profiles.TOA5)
    return ch.join(info, list(STATION), "left").select(
        *STATION, "ordinal", "channel", "units", "process", "logger_model", "serial_number", "program", "station_name")


def discover_archive_metadata(docs: DataFrame) -> DataFrame:
    """Archive stations: ordered distinct channels, the details of the last
    file and the provider's default position and offset."""
    ch = merged_channels(docs, profiles.ARCHIVE, "uri")
    info = latest_logger_info(docs, profiles.ARCHIVE)
    return ch.join(info, list(STATION), "left").select(
        *STATION, "ordinal", "channel", "units", "process", "logger_model", "serial_number", "program",
        F.lit(profiles.DEFAULT_LATITUDE).alias("latitude"), F.lit(profiles.DEFAULT_LONGITUDE).alias("longitude"),
        F.lit(profiles.DEFAULT_UTC_OFFSET[profiles.ARCHIVE]).alias("utc_offset"))


def discover_portal_metadata(docs: DataFrame) -> DataFrame:
    """Portal stations' channels in page order (latest page per station),
    with units, serial, and the transceiver and logger ids."""
    dev = portal.portal_devices(docs)
    latest = (dev.groupBy("station_key").agg(F.max(F.struct("fetched_at", "doc_id")).alias("b"))
              .select("station_key", F.col("b.doc_id").alias("doc_id")))
    dev = dev.join(latest, ["station_key", "doc_id"])
    devices = (dev.groupBy("doc_id")
               .agg(F.max(F.when(F.col("kind") == "transceiver", F.col("attributes")["ID"])).alias("transceiver_id"),
                    F.max(F.when(F.col("kind") == "logger", F.col("attributes")["Serial number"])).alias("logger_serial")))
    sensors = (dev.filter(F.col("kind") == "sensor")
               .withColumn("ordinal", F.row_number().over(Window.partitionBy("doc_id").orderBy("ordinal")) - 1))
    out = sensors.join(devices, "doc_id", "left")
    return out.select(F.lit(profiles.PORTAL).alias("provider"), "station_key", F.col("ordinal").cast("int"),
                      F.col("name").alias("channel"), F.col("attributes")["Units"].alias("units"),
                      F.col("attributes")["Serial number"].alias("serial"), "transceiver_id", "logger_serial")


def station_records(channels: DataFrame) -> DataFrame:
    """One metadata record per station from the ``channels`` that one provider's
    discovery found: name, position, offset, channel list, and as ``details``
    (JSON) all else that the discovery tells about the station as a whole."""
    own = {"provider", "station_key", "ordinal", "channel", "units", "process", "serial"}
    about = [column for column in channels.columns if column not in own]

    def told(column: str, kind: str, default: Column | None = None) -> Column:
        value = F.max(column) if column in about else F.lit(None) if default is None else default
        return value.cast(kind)
    listed = F.array_sort(F.collect_list(F.struct("ordinal", F.col("channel").alias("name"), "units")))
    return channels.groupBy(*STATION).agg(
        profiles.station_name(F.first("provider"), F.first("station_key")).alias("name"),
        told("latitude", "double").alias("latitude"), told("longitude", "double").alias("longitude"),
        told("elevation", "double").alias("elevation"), told("utc_offset", "string").alias("utc_offset"),
        told("procedure", "string").alias("procedure_url"), F.count("*").alias("channel_count"),
        F.transform(listed, lambda one: F.struct(one["name"].alias("name"), one["units"].alias("units"))).alias("channels"),
        F.to_json(F.first(F.struct(*about))).alias("details"))


def all_station_records(docs: DataFrame, cells: DataFrame, registry: DataFrame) -> DataFrame:
    """The metadata record of every provider's stations."""
    energy = (workbook.discover_workbook_metadata(cells)
              .withColumn("latitude", F.lit(profiles.DEFAULT_LATITUDE)).withColumn("longitude", F.lit(profiles.DEFAULT_LONGITUDE))
              .withColumn("utc_offset", F.lit(profiles.DEFAULT_UTC_OFFSET[profiles.WORKBOOK])))
    found = [discover_logger_metadata(docs), discover_archive_metadata(docs), discover_portal_metadata(docs),
             bulletin.discover_bulletin_metadata(docs, registry).rows, energy]
    return reduce(DataFrame.unionByName, map(station_records, found))
