"""The vocabulary graph, held as a (subject, predicate, object) table.

Source properties point to a canonical observed property and a unit with
``matchesObservedProperty`` and ``matchesUnitOfMeasurement``; targets carry
``rdfs:label``, ``definition``, ``description``, ``symbol`` and
``observationType``. Lookups are fixed two-hop paths, so the graph is
flattened by pivoting once and then joined like any dimension table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.functions import profiles

PROPERTY_EDGE = "matchesObservedProperty"
UNIT_EDGE = "matchesUnitOfMeasurement"
EDGES = [PROPERTY_EDGE, UNIT_EDGE]
ATTRIBUTES = ["label", "definition", "description", "symbol", "observationType"]
PROPERTY_REQUIRED = ["label", "definition", "description"]
UNIT_REQUIRED = ["label", "symbol", "definition"]


def _predicate_name():
    """``rdfs:label`` -> ``label``; ``...#name`` -> ``name``."""
    pred = F.col("predicate")
    return F.when(pred == "rdfs:label", F.lit("label")).otherwise(F.regexp_extract(pred, "#([^#]+)$", 1))


def _named(triples: DataFrame) -> DataFrame:
    return triples.select("subject", _predicate_name().alias("pred"), "object").distinct()


def attributes(triples: DataFrame) -> DataFrame:
    """One row per subject with its attribute objects (smallest if several)."""
    return (_named(triples).filter(F.col("pred").isin(ATTRIBUTES))
            .groupBy("subject").pivot("pred", ATTRIBUTES).agg(F.min("object")))


def edges(triples: DataFrame) -> DataFrame:
    """One row per source subject with its property and unit targets."""
    return (_named(triples).filter(F.col("pred").isin(EDGES))
            .groupBy("subject").pivot("pred", EDGES).agg(F.min("object"))
            .withColumnRenamed(PROPERTY_EDGE, "property_subject")
            .withColumnRenamed(UNIT_EDGE, "unit_subject"))


def build_vocabulary(triples: DataFrame) -> DataFrame:
    """One flat row per source property with its property and unit attributes."""
    attrs = attributes(triples)
    p = attrs.select(F.col("subject").alias("property_subject"),
                     F.col("label").alias("property_name"),
                     F.col("definition").alias("property_definition"),
                     F.col("description").alias("property_description"))
    u = attrs.select(F.col("subject").alias("unit_subject"),
                     F.col("label").alias("unit_name"), F.col("symbol").alias("unit_symbol"),
                     F.col("definition").alias("unit_definition"),
                     F.col("observationType").alias("observation_type"))
    local = F.substring_index(F.col("subject"), "#", -1)
    ns = F.substring_index(local, ":", 1)
    src = F.when(F.instr(local, ":") > 0, F.expr("substr(substring_index(subject, '#', -1), instr(substring_index(subject, '#', -1), ':') + 1)"))
    return (edges(triples).join(p, "property_subject", "left").join(u, "unit_subject", "left")
            .select("subject", ns.alias("namespace"), src.alias("source_property"),
                    "property_subject", "property_name", "property_definition", "property_description",
                    "unit_subject", "unit_name", "unit_symbol", "unit_definition", "observation_type"))


def audit_vocabulary(triples: DataFrame) -> DataFrame:
    """Flaws: a source with several property or unit targets, and targets that
    lack a required attribute (an empty string counts as present)."""
    named = _named(triples)
    multi = (named.filter(F.col("pred").isin(EDGES))
             .groupBy("subject", "pred").agg(F.count_distinct("object").alias("n"))
             .filter(F.col("n") > 1)
             .select("subject", F.when(F.col("pred") == PROPERTY_EDGE, F.lit("multiple_properties"))
                     .otherwise(F.lit("multiple_units")).alias("rule")))
    targets = (named.filter(F.col("pred").isin(EDGES))
               .select(F.col("object").alias("subject"),
                       F.when(F.col("pred") == PROPERTY_EDGE, F.lit("property")).otherwise(F.lit("unit")).alias("kind"))
               .distinct())
    required = (targets.select("subject", "kind", F.explode(
        F.when(F.col("kind") == "property", F.array(*[F.lit(a) for a in PROPERTY_REQUIRED]))
        .otherwise(F.array(*[F.lit(a) for a in UNIT_REQUIRED]))).alias("pred")))
    present = named.select("subject", "pred").distinct()
    missing = (required.join(present, ["subject", "pred"], "left_anti")
               .select("subject", F.concat(F.lit("missing_"), F.col("pred")).alias("rule")))
    return multi.unionByName(missing).distinct()


def channel_vocabulary(channels: DataFrame, vocab: DataFrame) -> DataFrame:
    """Attach the flattened vocabulary row of each ``(provider, channel)``.

    The vocabulary is a small lookup table; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    keyed = channels.withColumn("subject", profiles.vocab_subject(F.col("provider"), F.col("channel")))
    return keyed.join(vocab, "subject", "left")


def provider_channels(headers: DataFrame) -> DataFrame:
    """Distinct ``(provider, channel)`` with the units of the first header row."""
    return (headers.filter(F.col("name") != "")
            .groupBy("provider", F.col("name").alias("channel"))
            .agg(F.min_by("units", "header_id").alias("units")))


def lookup_observed_property(headers: DataFrame, triples: DataFrame) -> DataFrame:
    """Canonical property (label, definition, description) of each channel."""
    out = channel_vocabulary(provider_channels(headers), build_vocabulary(triples))
    return out.select("provider", "channel", F.col("property_name").alias("label"),
                      F.col("property_definition").alias("definition"),
                      F.col("property_description").alias("description"))


def lookup_unit(headers: DataFrame, triples: DataFrame) -> DataFrame:
    """Unit and the unit's observation type for each channel.

    With no unit edge the channel's own units text stands in for name and
    symbol, the definition is empty and the type is ``OM_Observation``.
    """
    out = channel_vocabulary(provider_channels(headers), build_vocabulary(triples))
    has_unit = F.col("unit_subject").isNotNull()
    return out.select(
        "provider", "channel",
        F.when(has_unit, F.col("unit_name")).otherwise(F.col("units")).alias("unit_name"),
        F.when(has_unit, F.col("unit_symbol")).otherwise(F.col("units")).alias("unit_symbol"),
        F.when(has_unit, F.col("unit_definition")).otherwise(F.lit("")).alias("unit_definition"),
        F.when(has_unit, F.col("observation_type")).otherwise(F.lit(profiles.OM_OBSERVATION)).alias("observation_type"))
