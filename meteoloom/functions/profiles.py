"""Per-provider settings, as plain values and as literal-map column lookups.

Lookups are ``try_element_at`` over a literal map, so they stay inside
whole-stage code generation and need no join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

TOA5 = "toa5"
PORTAL = "hobo_portal"
SWOB = "swob"
ARCHIVE = "toa5_archive"
WORKBOOK = "energy_workbook"
PROVIDERS = (TOA5, PORTAL, SWOB, ARCHIVE, WORKBOOK)

# Base IRI of the vocabulary graph.
VOCAB_BASE = "http://vocab.example.org/etl#"

# Vocabulary namespace of each provider's raw property names
# (energy workbooks have none).
VOCAB_NAMESPACE = {
    TOA5: "LoggerCSV",
    PORTAL: "PortalTSV",
    SWOB: "SwobXML",
    ARCHIVE: "ArchiveCSV",
}

# Station title templates: (NAME, LONG) per provider; a station is called
# "{NAME} {station_key}" and described as "{LONG} {station_key}".
STATION_TITLES = {
    TOA5: ("Logger Station", "Logger Weather Station"),
    PORTAL: ("Portal Station", "Portal Weather Station"),
    SWOB: ("Synoptic Station", "Synoptic Weather Station"),
    ARCHIVE: ("Archive Weather Station", "Archive Historical Weather Station"),
    WORKBOOK: ("Energy Usage", "Historical Energy Usage"),
}

# Text each provider writes for a missing reading.
MISSING_SENTINEL = {
    TOA5: "NAN",
    ARCHIVE: "NAN",
    SWOB: "MSNG",
    WORKBOOK: "- - -",
    PORTAL: "",
}

# Fixed UTC offset a station falls back to when its metadata has none.
DEFAULT_UTC_OFFSET = {
    ARCHIVE: "-07:00",
    WORKBOOK: "-07:00",
    PORTAL: "-06:00",
    TOA5: "+00:00",
    SWOB: "+00:00",
}

# Position given to archive and energy stations that have none.
DEFAULT_LATITUDE = 61.02741
DEFAULT_LONGITUDE = -138.41071
DEFAULT_POSITION_PROVIDERS = (ARCHIVE, WORKBOOK)

# Observation types of the OGC O&M model.
OBSERVATION_TYPE_BASE = "http://www.opengis.net/def/observationType/OGC-OM/2.0/"
OM_MEASUREMENT = OBSERVATION_TYPE_BASE + "OM_Measurement"
OM_COUNT = OBSERVATION_TYPE_BASE + "OM_CountObservation"
OM_OBSERVATION = OBSERVATION_TYPE_BASE + "OM_Observation"

# Entity attribute defaults of the sensor service.
SENSOR_ENCODING = "application/pdf"
UNKNOWN_PROCEDURE = "http://example.org/unknown"
LOCATION_ENCODING = "application/vnd.geo+json"
PROPERTY_DEFINITION_BASE = "http://example.org/"

# The logger time column.
TIMESTAMP_COLUMN = "TIMESTAMP"


def lookup(mapping: Mapping[str, str | None], key: Column) -> Column:
    """Column expression: ``mapping[key]``, null for unknown keys."""
    entries = []
    for k, v in mapping.items():
        entries += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*entries), key)


def station_name(provider: Column, key: Column) -> Column:
    short = lookup({p: t[0] for p, t in STATION_TITLES.items()}, provider)
    return F.concat(short, F.lit(" "), key)


def station_description(provider: Column, key: Column) -> Column:
    long = lookup({p: t[1] for p, t in STATION_TITLES.items()}, provider)
    return F.concat(long, F.lit(" "), key)


def datastream_name(provider: Column, key: Column, channel: Column) -> Column:
    """Datastream name: NAME for loggers, "Station" for portal and bulletin
    stations, LONG for archive and energy stations."""
    prefix = lookup({
        TOA5: STATION_TITLES[TOA5][0],
        PORTAL: "Station",
        SWOB: "Station",
        ARCHIVE: STATION_TITLES[ARCHIVE][1],
        WORKBOOK: STATION_TITLES[WORKBOOK][1],
    }, provider)
    return F.concat(prefix, F.lit(" "), key, F.lit(" "), channel)


def datastream_description(provider: Column, key: Column, channel: Column) -> Column:
    prefix = lookup({
        TOA5: STATION_TITLES[TOA5][0],
        PORTAL: STATION_TITLES[PORTAL][0],
        SWOB: STATION_TITLES[SWOB][0],
        ARCHIVE: STATION_TITLES[ARCHIVE][1],
        WORKBOOK: STATION_TITLES[WORKBOOK][1],
    }, provider)
    return F.concat(prefix, F.lit(" "), key, F.lit(" "), channel)


def vocab_subject(provider: Column, name: Column) -> Column:
    """Vocabulary subject of a raw property name (spaces become ``_``)."""
    ns = lookup(VOCAB_NAMESPACE, provider)
    return F.concat(F.lit(VOCAB_BASE), ns, F.lit(":"), F.regexp_replace(name, " ", "_"))
