"""Runnable jobs: each takes ``(spark, root)``, reads the stored tables under
``root`` and returns the job's result as a DataFrame.

These are the entry points a scheduler or a notebook calls; the logic lives
in ``sources``, ``operators``, ``plans``, ``sinks`` and ``streaming``.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoloom.functions import profiles
from meteoloom.functions.interval import Interval, filter_interval as _filter_interval
from meteoloom.operators import channels as ch
from meteoloom.operators import entities as ent
from meteoloom.operators import observations as obs
from meteoloom.operators import reconcile as rec
from meteoloom.operators import stations as st
from meteoloom.operators import summaries
from meteoloom.operators import vocabulary as voc
from meteoloom.operators import metadata as meta
from meteoloom.operators import payloads
from meteoloom.operators.joins import measured_side
from meteoloom.plans import discover as disc
from meteoloom.plans import increments
from meteoloom.plans import ingest as ing
from meteoloom.plans import publish as pub
from meteoloom.session import fresh_dir, use_utc
from meteoloom.sinks import observation_store as store
from meteoloom.sinks.cursors import save_cursors
from meteoloom.sinks.json_cache import export_json_cache, read_entries
from meteoloom.sinks.station_store import store_stations
from meteoloom.sources import bulletin, logger, portal, workbook
from meteoloom.sources import files as src_files
from meteoloom.sources.tables import Tables

_log = logging.getLogger("meteoloom")

# The week the weekly publication report covers, and the channel it leaves out.
REPORT_WEEK = Interval(datetime(2024, 1, 8, tzinfo=timezone.utc), datetime(2024, 1, 15, tzinfo=timezone.utc))
REPORT_BLOCKED = ["RelHum"]
# Interval used by the interval readers when none is given.
DEFAULT_INTERVAL = "2024-01-08T00:00:00+0000/2024-01-15T00:00:00+00:00"


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


def _set_apart(spark: SparkSession, rows: DataFrame, path: str | None, name: str) -> None:
    """Store what a job leaves out, with the reason, at ``path`` (a fresh
    folder under the shared checkpoint folder when not given)."""
    path = path or fresh_dir(spark, name)
    rows.write.mode("overwrite").parquet(path)
    _log.info("%s stored at %s", name.replace("-", " "), path)


# ---------------------------------------------------------------- observations

def latest_observations(spark: SparkSession, root: str) -> DataFrame:
    """Current observation table: one result per station, property and instant."""
    return obs.latest_observations(_tables(spark, root).observation_log)


def filter_interval(spark: SparkSession, root: str, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Raw log rows (repeats included) inside a closed interval."""
    log = _tables(spark, root).observation_log
    cols = ["obs_seq", "provider", "station_key", "property", "phenomenon_time", "result", "batch_id"]
    return _filter_interval(log.select(*cols), Interval.parse(interval))


def read_observations_interval(spark: SparkSession, root: str, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Current observations of all stations inside a closed interval."""
    current = obs.latest_observations(_tables(spark, root).observation_log)
    return _filter_interval(current, Interval.parse(interval))


def order_observations(spark: SparkSession, root: str) -> DataFrame:
    """All log rows in ascending UTC time within each station."""
    log = _tables(spark, root).observation_log
    ordered = obs.order_observations(log)
    return ordered.select("obs_seq", "provider", "station_key", "property", "phenomenon_time", "result")


def normalize_missing(spark: SparkSession, root: str) -> DataFrame:
    """Every log row with provider missing-value sentinels made null."""
    log = _tables(spark, root).observation_log
    return obs.normalize_missing(log.select("obs_seq", "provider", "property", "phenomenon_time", "result"))


def coerce_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed result columns for each delivered reading, by the observation
    type of its matched channel's unit."""
    t = _tables(spark, root)
    log = t.observation_log.select("obs_seq", "provider", "station_key", "property", "result").distinct()
    mapping = ch.match_channels(t.observation_log, t.channel_headers)
    units = voc.lookup_unit(t.channel_headers, t.vocab_triples).select("provider", "channel", "observation_type")
    routes = measured_side(mapping.join(units, ["provider", "channel"], "left"), "property-types")
    typed = obs.coerce_results(log.join(routes, ["provider", "station_key", "property"], "left"))
    return typed.select("obs_seq", "observation_type", "result_double", "result_long", "result_text")


def harmonize_observations(spark: SparkSession, root: str) -> DataFrame:
    """Current readings of all stations as one analysis table, with shared
    property names, units and numeric values."""
    t = _tables(spark, root)
    labels = voc.lookup_observed_property(t.channel_headers, t.vocab_triples).select("provider", "channel", "label")
    units = voc.lookup_unit(t.channel_headers, t.vocab_triples).select("provider", "channel", "unit_name", "unit_symbol")
    names = (ch.match_channels(t.observation_log, t.channel_headers).filter(F.col("channel").isNotNull())
             .join(labels, ["provider", "channel"], "left").join(units, ["provider", "channel"], "left")
             .withColumn("observed_property", F.coalesce("label", "channel")))
    return obs.harmonize(obs.latest_observations(t.observation_log), measured_side(names, "property-names"))


def summarize_daily_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each station's readings by property and UTC day: counts, extremes,
    means and totals, directions averaged as directions."""
    return summaries.daily_summaries(harmonize_observations(spark, root))


def find_sensor_outages(spark: SparkSession, root: str, shortest: timedelta = timedelta(hours=24),
                        as_of: datetime | None = None) -> DataFrame:
    """Spells in which a sensor gave no usable reading for a day or longer,
    those that still last included."""
    return summaries.sensor_outages(_tables(spark, root).observation_log, shortest, as_of)


def export_observation_cache(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the current observations as one JSON file per station and day
    below ``folder`` (a fresh one under the shared checkpoint folder when not
    given), for tools that read such a cache, and return the files' entries."""
    folder = folder or fresh_dir(spark, "observation-cache")
    export_json_cache(obs.latest_observations(_tables(spark, root).observation_log), folder)
    return read_entries(spark, folder)


# ---------------------------------------------------------------- channels

def match_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channel of each raw property name; the longest contained name wins."""
    t = _tables(spark, root)
    return ch.match_channels(t.observation_log, t.channel_headers)


def keep_known_properties(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Log rows whose property matches a channel of their station. The other
    properties are stored at ``rejects`` with their row counts."""
    t = _tables(spark, root)
    log = t.observation_log.select("obs_seq", "provider", "station_key", "property", "phenomenon_time", "result")
    found = ch.keep_known_properties(log, t.channel_headers)
    _set_apart(spark, found.dropped.withColumn("reason", F.lit("no matching channel")), rejects, "unknown-properties")
    return found.kept.select("obs_seq", "provider", "station_key", "property", "phenomenon_time", "result", "channel")


def filter_channels(spark: SparkSession, root: str, allowed: list[str] | None = None,
                    blocked: list[str] | None = None) -> DataFrame:
    """Station channels kept by an allow list, or else a block list."""
    headers = _tables(spark, root).channel_headers
    channels = headers.filter(F.col("name") != "").select("provider", "station_key", "name").distinct()
    return ch.filter_channels(channels, allowed, blocked)


def distinct_channels(spark: SparkSession, root: str) -> DataFrame:
    """Each station's channel list merged across files, order kept."""
    return ch.distinct_channels(_tables(spark, root).channel_headers)


def duplicate_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channel names repeated within one file of a station."""
    return ch.duplicate_channels(_tables(spark, root).channel_headers)


# ---------------------------------------------------------------- vocabulary

def build_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Flat vocabulary: one row per source property."""
    v = voc.build_vocabulary(_tables(spark, root).vocab_triples)
    return v.select("namespace", "source_property", "property_name", "property_definition",
                    "property_description", "unit_name", "unit_symbol", "unit_definition", "observation_type")


def audit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary flaws per subject and rule."""
    return voc.audit_vocabulary(_tables(spark, root).vocab_triples)


def lookup_observed_property(spark: SparkSession, root: str) -> DataFrame:
    """Canonical observed property of each provider channel."""
    t = _tables(spark, root)
    return voc.lookup_observed_property(t.channel_headers, t.vocab_triples)


def lookup_unit(spark: SparkSession, root: str) -> DataFrame:
    """Unit and observation type of each provider channel."""
    t = _tables(spark, root)
    return voc.lookup_unit(t.channel_headers, t.vocab_triples)


# ---------------------------------------------------------------- stations and entities

def assemble_stations(spark: SparkSession, root: str) -> DataFrame:
    """One templated station row per station."""
    return st.assemble_stations(_tables(spark, root).weather_stations)


def select_new_stations(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Fetched stations that have no stored metadata yet."""
    t = _tables(spark, root)
    return st.select_new_stations(t.raw_documents, t.weather_stations, overwrite)


def show_metadata_key(spark: SparkSession, root: str, key_path: str = "station_serial_number") -> DataFrame:
    """One metadata key path for every station."""
    return st.show_metadata_key(_tables(spark, root).weather_stations, key_path)


def build_things(spark: SparkSession, root: str) -> DataFrame:
    """The Thing wanted for each station."""
    return ent.build_things(_tables(spark, root).weather_stations)


def build_locations(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """The Location wanted for each station with a position. Stations without
    one are stored at ``rejects``."""
    found = ent.build_locations(_tables(spark, root).weather_stations)
    _set_apart(spark, found.errors.withColumnRenamed("rule", "reason"), rejects, "stations-without-coordinates")
    return found.rows


def build_sensors(spark: SparkSession, root: str) -> DataFrame:
    """One Sensor per station channel."""
    t = _tables(spark, root)
    return ent.build_sensors(t.channel_headers, t.weather_stations)


def build_observed_properties(spark: SparkSession, root: str) -> DataFrame:
    """ObservedProperties shared across stations."""
    t = _tables(spark, root)
    return ent.build_observed_properties(t.channel_headers, t.vocab_triples)


def build_datastreams(spark: SparkSession, root: str) -> DataFrame:
    """The Datastream wanted for each station channel."""
    t = _tables(spark, root)
    return ent.build_datastreams(t.channel_headers, t.vocab_triples, t.sta_entities)


def attach_links(spark: SparkSession, root: str) -> DataFrame:
    """Existing Thing and Datastream ids of each station channel."""
    t = _tables(spark, root)
    return ent.attach_links(t.channel_headers, t.sta_entities)


def audit_entities(spark: SparkSession, root: str) -> DataFrame:
    """Problems in the wanted entities, before publishing."""
    t = _tables(spark, root)
    return ent.audit_entities(t.weather_stations, t.channel_headers, t.vocab_triples)


def _entity_plan(t: Tables):
    things = ent.build_things(t.weather_stations)
    datastreams = ent.build_datastreams(t.channel_headers, t.vocab_triples, t.sta_entities)
    thing_plan = rec.reconcile_things(things, t.sta_entities)
    ds_plan = rec.reconcile_datastreams(datastreams, thing_plan, t.sta_entities)
    return things, datastreams, thing_plan, ds_plan


def reconcile_entities(spark: SparkSession, root: str) -> DataFrame:
    """create / update / reuse for wanted Things and Datastreams."""
    _, _, thing_plan, ds_plan = _entity_plan(_tables(spark, root))
    return thing_plan.unionByName(ds_plan.drop("thing_iot_id"))


def render_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Method, URL and JSON body of each planned Thing and Datastream write."""
    t = _tables(spark, root)
    things, datastreams, thing_plan, ds_plan = _entity_plan(t)
    plan = thing_plan.withColumn("thing_iot_id", F.col("iot_id")).unionByName(ds_plan)
    bodies = (payloads.thing_bodies(things).withColumn("entity_type", F.lit("Thing"))
              .unionByName(payloads.datastream_bodies(datastreams, t.sta_entities)
                           .withColumn("entity_type", F.lit("Datastream"))))
    return payloads.render_requests(plan, bodies)


def reconcile_locations(spark: SparkSession, root: str) -> DataFrame:
    """reuse or create for each station's wanted Location."""
    t = _tables(spark, root)
    return rec.reconcile_locations(ent.build_locations(t.weather_stations).rows,
                                   ent.build_things(t.weather_stations), t.sta_entities)


# ---------------------------------------------------------------- publication

def _plan(t: Tables, interval=None, allowed=None, blocked=None, coerced: bool = False) -> DataFrame:
    return pub.plan_publication(t.observation_log, t.channel_headers, t.sta_entities, t.sta_observations,
                                t.vocab_triples, interval, allowed, blocked, coerced)


def route_observations(spark: SparkSession, root: str) -> DataFrame:
    """Each current observation's Datastream, or unavailable."""
    t = _tables(spark, root)
    return pub.route_observations(t.observation_log, t.channel_headers, t.sta_entities)


def _published(spark: SparkSession, plan: DataFrame, delivery, what: str, one_each: bool = False) -> DataFrame:
    """Write a publication plan, send what it asks for, report its outcome
    counts and return it. With ``one_each`` a Datastream gets one request for an
    instant, even if several properties lead to it."""
    folder = fresh_dir(spark, "publication")
    plan.write.mode("overwrite").parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    requests = pub.observation_requests(plan)
    sent = _outbox_delivery(spark, delivery)(spark, pub.one_request_each(requests) if one_each else requests)
    counts = pub.outcome_counts(plan)
    counts.write.mode("overwrite").parquet(f"{folder}/counts")
    report = {r.outcome: r.n for r in spark.read.parquet(f"{folder}/counts").collect()}   # four rows
    failed = sent.filter(F.col("error").isNotNull()).count()
    _log.info("published %s: %s; %d requests failed", what, report, failed)
    return plan


def publish_observations_interval(spark: SparkSession, root: str, interval: str | None = None,
                                  allowed: list[str] | None = None, blocked: list[str] | None = None,
                                  delivery=None) -> DataFrame:
    """Publish the current readings of a closed interval (all of them when
    none is given): plan each reading's outcome, POST the created and PATCH
    the updated ones (nothing is sent for reused or unavailable readings),
    and report the outcome counts. Returns the plan, one row per reading.

    The plan is written once and read back, so the requests and the counts
    come from the same plan; without a ``delivery`` the requests are queued
    in an outbox folder.
    """
    t = _tables(spark, root)
    iv = Interval.parse(interval) if interval else None
    plan = _published(spark, _plan(t, iv, allowed, blocked), delivery, str(iv or "all readings"))
    return plan.select("provider", "station_key", "property", "phenomenon_time", "datastream_iot_id",
                       "result_json", "outcome")


def publish_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many of a week's current readings would be created, updated,
    reused or unavailable, with one channel blocked."""
    t = _tables(spark, root)
    return pub.outcome_counts(_plan(t, REPORT_WEEK, None, REPORT_BLOCKED))


def audit_service_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations on the service that should not stand: later copies for one
    Datastream and instant, and those that no current reading backs."""
    t = _tables(spark, root)
    return rec.unsound_observations(t.sta_observations, pub.route_observations(t.observation_log, t.channel_headers, t.sta_entities))


def sync_summary(spark: SparkSession, root: str) -> DataFrame:
    """Publication outcome counts per station over the whole time span."""
    t = _tables(spark, root)
    return pub.outcome_counts(_plan(t), by=("provider", "station_key"))


def build_observations(spark: SparkSession, root: str) -> DataFrame:
    """Service observation bodies of every routed current reading."""
    return pub.build_observations(_plan(_tables(spark, root), coerced=True))


def reconcile_observations(spark: SparkSession, root: str) -> DataFrame:
    """created / updated / reused per Datastream and instant."""
    plan = _plan(_tables(spark, root), coerced=True).filter(F.col("outcome") != "unavailable")
    return plan.select("datastream_iot_id", "phenomenon_time", "outcome", "existing_iot_id")



# ---------------------------------------------------------------- logger files

def toa5_readings(spark: SparkSession, root: str) -> DataFrame:
    """Reading rows of live logger bodies."""
    return logger.toa5_readings(_tables(spark, root).raw_documents)


def toa5_station_info(spark: SparkSession, root: str) -> DataFrame:
    """Logger details line of each whole logger body."""
    return logger.toa5_station_info(_tables(spark, root).raw_documents)


def toa5_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channels named in each whole logger body's header lines."""
    out = logger.toa5_channels(_tables(spark, root).raw_documents)
    return out.select("doc_id", "provider", "station_key", "ordinal", "name", "units", "process")


def toa5_archive_readings(spark: SparkSession, root: str) -> DataFrame:
    """Reading rows of archive bodies with UTC times."""
    t = _tables(spark, root)
    return logger.toa5_archive_readings(t.raw_documents, t.weather_stations)


def unpivot_readings(spark: SparkSession, root: str) -> DataFrame:
    """Live logger reading rows in long form."""
    t = _tables(spark, root)
    return logger.unpivot_readings(t.raw_documents, t.source_files)


def attach_headers(spark: SparkSession, root: str) -> DataFrame:
    """Cells of headerless fragments named from saved file headers."""
    t = _tables(spark, root)
    return logger.attach_headers(t.raw_documents, t.source_files)


def rollup_station_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Logger station details from each station's last file."""
    return disc.rollup_station_attributes(_tables(spark, root).raw_documents)


def discover_logger_metadata(spark: SparkSession, root: str, metadata: str | None = None,
                             overwrite: bool = False) -> DataFrame:
    """Live logger stations' channels and details, discovered from the
    header lines of their files.

    Stored as well, under ``metadata`` (a fresh folder under the shared
    checkpoint folder when not given): ``stations``, one row per station
    that has no stored metadata yet (all of them with ``overwrite``), with
    its templated name, details and channel list; and ``files``, the
    station's data files with their current length and modified time.
    """
    t = _tables(spark, root)
    channels = disc.discover_logger_metadata(t.raw_documents)
    folder = metadata or fresh_dir(spark, "logger-metadata")
    new = st.select_new_stations(channels, t.weather_stations, overwrite)
    chosen = channels.join(new, ["provider", "station_key"], "left_semi")
    channel_list = F.array_sort(F.collect_list(F.struct("ordinal", "channel", "units", "process")))
    stations = (chosen.groupBy("provider", "station_key", "station_name", "logger_model", "serial_number", "program")
                .agg(channel_list.alias("channels"))
                .withColumn("name", profiles.station_name(F.col("provider"), F.col("station_key")))
                .withColumn("description", profiles.station_description(F.col("provider"), F.col("station_key"))))
    stations.write.mode("overwrite").parquet(f"{folder}/stations")
    files = src_files.file_manifest(t.source_files.join(new, ["provider", "station_key"], "left_semi")).rows
    files.write.mode("overwrite").parquet(f"{folder}/files")
    return channels


def discover_archive_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Archive stations' channels, details and default position."""
    return disc.discover_archive_metadata(_tables(spark, root).raw_documents)


# ---------------------------------------------------------------- portal

def hobo_readings(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Reading rows of portal TSV bodies. Lines with bad times are stored at
    ``rejects``."""
    t = _tables(spark, root)
    found = portal.hobo_readings(t.raw_documents, t.weather_stations)
    _set_apart(spark, found.rejects, rejects, "rejected-lines")
    return found.rows


def assign_sections(spark: SparkSession, root: str) -> DataFrame:
    """Key-value items of portal pages with their section."""
    items = portal.page_items(_tables(spark, root).raw_documents)
    return portal.assign_sections(items).select("doc_id", "item_no", "section", "section_name", "key", "value")


def portal_devices(spark: SparkSession, root: str) -> DataFrame:
    """Device records of portal pages."""
    out = portal.portal_devices(_tables(spark, root).raw_documents)
    return out.select("doc_id", "station_key", "ordinal", "kind", "name", "attributes")


def portal_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Downloadable data files linked from portal pages."""
    out = portal.portal_data_files(_tables(spark, root).raw_documents)
    return out.select("doc_id", "station_key", "launch_index", "label", "filename", "url")


def portal_latest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Latest-conditions readings of portal pages."""
    return portal.portal_latest_readings(_tables(spark, root).raw_documents)


def discover_portal_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Portal stations' channels and device ids."""
    return disc.discover_portal_metadata(_tables(spark, root).raw_documents)


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """Drift found in fetched portal pages."""
    return portal.audit_pages(_tables(spark, root).raw_documents)


# ---------------------------------------------------------------- bulletins and registry

def swob_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every result element of every bulletin."""
    out = bulletin.swob_observations(_tables(spark, root).raw_documents).rows
    return out.select("doc_id", "station_key", "ordinal", "property", "result", "uom", "phenomenon_time")


def swob_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channels of each station's latest bulletin."""
    return bulletin.swob_channels(_tables(spark, root).raw_documents).drop("provider")


def station_registry_table(spark: SparkSession, root: str) -> DataFrame:
    """The bulletin station registry as a typed table."""
    return bulletin.station_registry_table(_tables(spark, root).station_registry)


def swob_requests(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Latest-bulletin URLs to fetch. Registry rows of an unknown station type
    are stored at ``rejects``."""
    found = bulletin.swob_requests(_tables(spark, root).station_registry)
    _set_apart(spark, found.errors, rejects, "unknown-station-types")
    return found.rows


def enrich_from_registry(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Registry columns of each bulletin station. Stations without a registry
    row are stored at ``rejects`` too."""
    t = _tables(spark, root)
    keys = t.weather_stations.filter(F.col("provider") == "swob").select("station_key").distinct()
    found = bulletin.enrich_from_registry(keys, t.station_registry)
    _set_apart(spark, found.errors, rejects, "stations-without-registry-row")
    return found.rows


def discover_bulletin_metadata(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Bulletin stations' channels with registry name and position. Stations
    without a registry row are stored at ``rejects`` too."""
    t = _tables(spark, root)
    found = bulletin.discover_bulletin_metadata(t.raw_documents, t.station_registry)
    _set_apart(spark, found.errors, rejects, "stations-without-registry-row")
    return found.rows


def store_station_metadata(spark: SparkSession, root: str, metadata: str | None = None, overwrite: bool = False,
                           rejects: str | None = None) -> DataFrame:
    """Discover the metadata of every provider's stations and store one record
    for each at ``metadata``. Stations stored before stay as they are, edits by
    hand included, unless ``overwrite`` is set. Bulletin stations without a
    registry row are stored at ``rejects`` too."""
    t = _tables(spark, root)
    found = disc.all_station_records(t.raw_documents, t.workbook_cells, t.station_registry)
    unknown = bulletin.discover_bulletin_metadata(t.raw_documents, t.station_registry).errors
    _set_apart(spark, unknown, rejects, "stations-without-registry-row")
    table = store_stations(spark, found, metadata or fresh_dir(spark, "station-records"), overwrite)
    return table.drop("details")


def fetch_latest_bulletins(spark: SparkSession, root: str, table: str | None = None, rejects: str | None = None) -> DataFrame:
    """Fetch the registry stations' latest bulletins, each version that the
    host served, and return the observation table they are folded into. What
    could not be used is stored under ``rejects``: URLs that serve nothing
    (``unavailable``), bodies that do not parse (``malformed``) and stations
    of an unknown type (``unknown_types``)."""
    t = _tables(spark, root)
    table, rejects = table or fresh_dir(spark, "observations"), rejects or fresh_dir(spark, "bulletin-rejects")
    found = bulletin.served_bulletins(t.remote_files, t.station_registry)
    for name, rows in (("unavailable", found.unavailable), ("malformed", found.malformed), ("unknown_types", found.unknown_types)):
        _set_apart(spark, rows, f"{rejects}/{name}", f"{name}-bulletins")
    store.fold_log_rows(spark, found.rows, table, ("fetched_at", "doc_id", "ordinal"))
    return store.read_store(spark, table).select(*ing.OBS)


# ---------------------------------------------------------------- workbooks

def workbook_readings(spark: SparkSession, root: str) -> DataFrame:
    """Reading rows of workbook Summary sheets."""
    t = _tables(spark, root)
    return workbook.workbook_readings(t.workbook_cells, t.weather_stations)


def workbook_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Channel list and configuration of each workbook."""
    return workbook.workbook_metadata(_tables(spark, root).workbook_cells)


def discover_workbook_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Energy stations' channels and configuration."""
    return workbook.discover_workbook_metadata(_tables(spark, root).workbook_cells)


# ---------------------------------------------------------------- files

def file_manifest(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Listed data files of every station. Files that could not be listed are
    stored at ``rejects``."""
    t = _tables(spark, root)
    found = src_files.file_manifest(t.source_files, t.weather_stations)
    _set_apart(spark, found.warnings, rejects, "missing-files")
    return found.rows


def plan_increments(spark: SparkSession, root: str) -> DataFrame:
    """Full, partial or no read for each data file."""
    return src_files.plan_increments(_tables(spark, root).source_files)


# ---------------------------------------------------------------- ingest into the store

def _stored(spark: SparkSession, observations: DataFrame, table: str | None) -> DataFrame:
    """Upsert into the observation table at ``table`` (a fresh folder under
    the shared checkpoint folder when not given) and return what it holds."""
    path = table or fresh_dir(spark, "observations")
    store.upsert_observations(spark, observations, path)
    return store.read_store(spark, path).select(*ing.OBS)


def ingest_logger_observations(spark: SparkSession, root: str, table: str | None = None,
                               cursors: str | None = None, rejects: str | None = None) -> DataFrame:
    """Live logger bodies -> stored UTC observations; then each file's header
    and next byte are saved in the cursor table at ``cursors``. Lines with bad
    times are stored at ``rejects``."""
    t = _tables(spark, root)
    out = ing.ingest_logger(t.raw_documents, t.source_files, t.weather_stations)
    _set_apart(spark, out.rejects, rejects, "rejected-lines")
    stored = _stored(spark, out.observations, table)
    save_cursors(spark, out.cursors, cursors or fresh_dir(spark, "file-cursors"))
    return stored


def _fetch_portal_increments(spark: SparkSession, t: Tables, transport, now_epoch: int | None) -> DataFrame:
    """New bodies of the portal's data files: each planned read is preceded
    by the request that makes the portal regenerate the file."""
    from meteoloom.sources import remote
    files = t.source_files.filter(F.col("provider") == "hobo_portal")
    plan = src_files.plan_increments(files).filter(F.col("action") != "skip")
    requests = (plan.join(files.select("file_id", "station_key"), "file_id")
                .select("station_key", "uri",
                        F.when(F.col("action") == "partial", F.col("offset")).alias("range_start")))
    now = int(now_epoch if now_epoch is not None else datetime.now(timezone.utc).timestamp())
    refresh = portal.refresh_requests(t.raw_documents, now).select("uri", "refresh_url")
    fetched = remote.fetch_after_refresh(spark, requests, refresh, transport)
    good = fetched.filter(F.col("status").isin(200, 206))
    return good.select(F.abs(F.xxhash64("uri", "range_start", F.current_timestamp())).alias("doc_id"),
                       F.lit("hobo_portal").alias("provider"), "station_key", "uri",
                       F.coalesce("range_start", F.lit(0)).cast("long").alias("byte_offset"),
                       F.current_timestamp().alias("fetched_at"), F.decode("body", "UTF-8").alias("content"))


def ingest_portal_observations(spark: SparkSession, root: str, table: str | None = None,
                               cursors: str | None = None, transport=None,
                               now_epoch: int | None = None) -> DataFrame:
    """Portal TSV bodies -> stored UTC observations matched to channels; then
    each file's header and next byte are saved in the cursor table.

    With a ``transport`` the planned increments of the portal's data files
    are fetched first (each after its regeneration request) and ingested
    together with the stored bodies."""
    t = _tables(spark, root)
    docs = t.raw_documents
    if transport is not None:
        docs = docs.unionByName(_fetch_portal_increments(spark, t, transport, now_epoch), allowMissingColumns=True)
    out = ing.ingest_portal(docs, t.source_files, t.channel_headers, t.weather_stations)
    stored = _stored(spark, out.observations, table)
    save_cursors(spark, out.cursors, cursors or fresh_dir(spark, "file-cursors"))
    return stored


def ingest_bulletin_observations(spark: SparkSession, root: str, table: str | None = None,
                                 rejects: str | None = None) -> DataFrame:
    """XML bulletins -> stored observations, corrections replacing. Malformed
    bodies are stored at ``rejects``."""
    out = ing.ingest_bulletins(_tables(spark, root).raw_documents)
    _set_apart(spark, out.rejects, rejects, "malformed-bulletins")
    return _stored(spark, out.observations, table)


def ingest_archive_observations(spark: SparkSession, root: str, table: str | None = None,
                                interval: str | None = None) -> DataFrame:
    """Archive logger bodies -> stored UTC observations."""
    t = _tables(spark, root)
    iv = Interval.parse(interval) if interval else None
    return _stored(spark, ing.ingest_archive(t.raw_documents, t.weather_stations, interval=iv).observations, table)


def ingest_workbook_observations(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Workbook Summary cells -> stored UTC observations."""
    t = _tables(spark, root)
    return _stored(spark, ing.ingest_workbooks(t.workbook_cells, t.weather_stations).observations, table)


def ingest_mixed_providers(spark: SparkSession, root: str, table: str | None = None,
                           rejects: str | None = None) -> DataFrame:
    """Every provider's reader over the mixed document table -> one store. Bad
    lines and bodies and unknown providers are stored at ``rejects``."""
    t = _tables(spark, root)
    # One pass over the documents: the readers of all providers share one
    # persisted copy (spilled to disk when large, rebuilt from the source if
    # an executor is lost) instead of each scanning the table.
    docs = t.raw_documents.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = ing.ingest_mixed(docs, t.workbook_cells, t.source_files, t.channel_headers, t.weather_stations)
        _set_apart(spark, out.rejects, rejects, "rejected-documents")
        return _stored(spark, out.observations, table)
    finally:
        docs.unpersist()


def sync_fetched_observations(spark: SparkSession, root: str, table: str | None = None, rejects: str | None = None,
                              delivery=None) -> DataFrame:
    """Carry the fetched documents of all providers through to the service:
    store their readings in the observation table, then create or update them on
    the service. Returns each reading's Datastream and outcome.

    Only readings from these documents are sent, not others that the table
    holds. What cannot be read is stored at ``rejects``."""
    t = _tables(spark, root)
    out = ing.ingest_mixed(t.raw_documents, t.workbook_cells, t.source_files, t.channel_headers, t.weather_stations)
    _set_apart(spark, out.rejects, rejects, "rejected-documents")
    fetched = fresh_dir(spark, "fetched-observations")
    out.observations.select(*ing.OBS).write.parquet(fetched)
    readings = spark.read.parquet(fetched)
    store.upsert_observations(spark, readings, table or fresh_dir(spark, "observations"))
    plan = pub.plan_current(readings, t.channel_headers, t.sta_entities, t.vocab_triples, None, None,
                            rec.first_existing_observations(t.sta_observations), coerced=True)
    return (_published(spark, plan, delivery, "fetched readings", one_each=True)
            .select("provider", "station_key", "property", "phenomenon_time", "datastream_iot_id", "outcome"))


def fetch_logger_increments_chunked(spark: SparkSession, root: str, piece_bytes: int = increments.PIECE_BYTES,
                                    table: str | None = None, cursors: str | None = None,
                                    rejects: str | None = None) -> DataFrame:
    """Poll the live logger files through all versions that their hosts served
    and return the observation table. Each poll reads only the bytes that the
    files have gained, in pieces of bounded size (see
    :func:`meteoloom.plans.increments.poll_logger_files`)."""
    t = _tables(spark, root)
    history = Window.partitionBy("uri").orderBy("served_from", "version_id")
    versions = t.remote_files.filter(F.col("provider") == profiles.TOA5).withColumn("poll", F.row_number().over(history))
    table, cursors = table or fresh_dir(spark, "observations"), cursors or fresh_dir(spark, "file-cursors")
    rejects = rejects or fresh_dir(spark, "rejected-lines")
    last = versions.agg(F.max("poll")).first()[0] or 0   # a file's versions, not files
    for poll in range(1, last + 1):
        increments.poll_logger_files(spark, versions.filter(F.col("poll") == poll), t.weather_stations, table, cursors, rejects, piece_bytes)
    return store.read_store(spark, table).select(*ing.OBS)


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Long rows of all logger, archive and portal documents, no dedup."""
    t = _tables(spark, root)
    return ing.union_sources(t.raw_documents, t.source_files, t.weather_stations)


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Local time texts per station with UTC instants and ISO text."""
    t = _tables(spark, root)
    return ing.normalize_timestamps(t.raw_documents, t.workbook_cells, t.weather_stations)


# ---------------------------------------------------------------- stored tables

UPSERT_CUTOFF = 1500


def upsert_observations(spark: SparkSession, root: str, cutoff: int = UPSERT_CUTOFF,
                        table: str | None = None) -> DataFrame:
    """Store the log's rows below a batch cutoff, then upsert the rest as a
    batch; returns the stored table."""
    log = _tables(spark, root).observation_log
    path = table or fresh_dir(spark, "observations")
    store.upsert_observations(spark, obs.latest_observations(log.filter(F.col("batch_id") < cutoff)), path)
    store.upsert_observations(spark, obs.latest_observations(log.filter(F.col("batch_id") >= cutoff)), path)
    return store.read_store(spark, path)


def apply_metadata_patches(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Station metadata after the queued manual edits, written as the merged
    metadata table at ``table`` (a fresh folder under the shared checkpoint
    folder when not given) and read back from there."""
    t = _tables(spark, root)
    merged = meta.apply_metadata_patches(t.weather_stations, t.metadata_patches)
    path = table or fresh_dir(spark, "station-metadata")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- streams

def stream_ingest_observations(spark: SparkSession, root: str, table: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Fold the observation log, read as a stream, into the current
    observation table (late corrections of any age applied) and return the
    table once the stream has drained what is available."""
    from meteoloom.streaming import ingest as stream_ingest
    use_utc(spark)
    table = table or fresh_dir(spark, "stream-observations")
    checkpoint = checkpoint or fresh_dir(spark, "stream-ingest-checkpoint")
    log = stream_ingest.read_log_stream(spark, Tables(spark, root).path("observation_log"))
    stream_ingest.start_ingest(log, table, checkpoint).awaitTermination()
    return stream_ingest.read_current(spark, table)


def _outbox_delivery(spark: SparkSession, delivery):
    from meteoloom.sinks.service import Delivery
    return delivery or Delivery(outbox=fresh_dir(spark, "service-outbox"))


def publish_observations(spark: SparkSession, root: str, interval: str | None = None,
                         delivery=None) -> DataFrame:
    """Send the planned creates and updates of current observations (all of
    them, or a closed interval's) to each Datastream's collection on the
    service, and return one row per request with its response. Without a
    ``delivery`` the requests are queued in an outbox folder."""
    t = _tables(spark, root)
    iv = Interval.parse(interval) if interval else None
    requests = pub.observation_requests(_plan(t, iv))
    return _outbox_delivery(spark, delivery)(spark, requests)


def stream_publish_observations(spark: SparkSession, root: str, delivery=None,
                                state_table: str | None = None, ledger: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Publish the observation log, read as a stream, to the service: every
    micro-batch sends creates for new readings and updates for corrected
    ones, never a request whose value the service already has or was
    already sent. Returns the ledger of requests made."""
    from meteoloom.streaming import ingest as stream_ingest
    from meteoloom.streaming import publish as stream_publish
    t = _tables(spark, root)
    ctx = stream_publish.PublishContext(
        headers=t.channel_headers, entities=t.sta_entities, triples=t.vocab_triples,
        sta_observations=t.sta_observations,
        state_table=state_table or fresh_dir(spark, "stream-publish-state"),
        ledger=ledger or fresh_dir(spark, "stream-publish-ledger"),
        delivery=_outbox_delivery(spark, delivery))
    log = stream_ingest.read_log_stream(spark, t.path("observation_log"))
    query = stream_publish.start_publish(log, ctx, checkpoint or fresh_dir(spark, "stream-publish-checkpoint"))
    query.awaitTermination()
    return stream_publish.read_ledger(spark, ctx.ledger)


def publish_station_entities(spark: SparkSession, root: str, delivery=None) -> DataFrame:
    """Create or update Things, Locations, Sensors, ObservedProperties and
    Datastreams of all stations on the service, in dependency order; returns
    each entity's outcome, request, response and id (the links to keep)."""
    from meteoloom.plans import publish_entities as pe
    t = _tables(spark, root)
    return pe.publish_station_entities(spark, t.weather_stations, t.channel_headers, t.vocab_triples,
                                       t.sta_entities, _outbox_delivery(spark, delivery)).drop("body")


def publish_entities(spark: SparkSession, root: str, delivery=None) -> DataFrame:
    """Send the planned Thing and Datastream creates and updates (those of
    ``reconcile_entities``) to the service, Things first so a new Thing's
    returned id places its Datastreams; Sensors and ObservedProperties are
    linked by their existing ids. Returns outcomes, requests and ids."""
    from meteoloom.plans import publish_entities as pe
    t = _tables(spark, root)
    out = pe.publish_station_entities(spark, t.weather_stations, t.channel_headers, t.vocab_triples,
                                      t.sta_entities, _outbox_delivery(spark, delivery),
                                      types=("Thing", "Datastream"))
    return out.filter(F.col("entity_type").isin("Thing", "Datastream")).drop("body")


def stream_publish_entities(spark: SparkSession, root: str, delivery=None, stations: str | None = None,
                            ledger: str | None = None, checkpoint: str | None = None, rejects: str | None = None) -> DataFrame:
    """Follow the station table as a stream and send the service what differs
    in Things, Locations, Sensors, ObservedProperties and Datastreams. Returns
    each wanted entity's outcome against the service before the stream. Stations
    without coordinates are stored at ``rejects``."""
    from meteoloom.streaming import ingest as stream_ingest
    from meteoloom.streaming import publish_entities as stream_entities
    t = _tables(spark, root)
    ctx = stream_entities.EntityContext(
        headers=t.channel_headers, triples=t.vocab_triples, entities=t.sta_entities,
        stations=stations or fresh_dir(spark, "stream-stations"), ledger=ledger or fresh_dir(spark, "stream-entity-ledger"),
        delivery=_outbox_delivery(spark, delivery))
    rows = stream_ingest.read_log_stream(spark, t.path("weather_stations"))
    stream_entities.start_publish(rows, ctx, checkpoint or fresh_dir(spark, "stream-entity-checkpoint")).awaitTermination()
    _set_apart(spark, ent.build_locations(stream_entities.seen_stations(spark, ctx)).errors, rejects, "stations-without-position")
    return stream_entities.entity_outcomes(spark, ctx)


def publication_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per Datastream: how many current readings the service still lacks
    (``to_create``) or holds with another value (``to_update``), the latest
    current reading, the latest reading on the service, and how far the
    service trails (``lag_hours``; null when the service has none)."""
    t = _tables(spark, root)
    plan = _plan(t).filter(F.col("datastream_iot_id").isNotNull() & (F.col("outcome") != "unavailable"))
    wanted = (plan.groupBy("provider", "station_key", "datastream_iot_id")
              .agg(F.count_if(F.col("outcome") == "created").alias("to_create"),
                   F.count_if(F.col("outcome") == "updated").alias("to_update"),
                   F.max("phenomenon_time").alias("latest_current")))
    held = (t.sta_observations.groupBy("datastream_iot_id")
            .agg(F.max("phenomenon_time").alias("latest_on_service")))
    lag = (F.unix_timestamp("latest_current") - F.unix_timestamp("latest_on_service")) / 3600.0
    return (wanted.join(held, "datastream_iot_id", "left")
            .select("provider", "station_key", "datastream_iot_id", "to_create", "to_update",
                    "latest_current", "latest_on_service", F.greatest(lag, F.lit(0.0)).alias("lag_hours")))
