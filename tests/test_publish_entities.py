"""Entity publication in dependency order: ids returned for new Things,
Sensors and ObservedProperties place and link the Datastreams sent after
them; an outbox, which returns no ids, leaves those Datastreams waiting."""

import sys
import zlib

from pyspark import cloudpickle
from pyspark.sql import functions as F

import frames
from meteoloom.plans import jobs

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_outbox_run_defers_children_of_new_things(spark):
    root = frames.data_dir("sf0.001")
    out = jobs.publish_station_entities(spark, root)
    new_things = {(r.provider, r.station_key) for r in out.filter((F.col("entity_type") == "Thing")
                                                                    & (F.col("outcome") == "create")).collect()}
    for r in out.filter(F.col("entity_type").isin("Datastream", "Location")).collect():
        if r.outcome == "create" and (r.provider, r.station_key) in new_things:
            assert r.url is None and r.error == "parent id not known yet"
    # ids of reused entities are their existing ids
    assert out.filter((F.col("outcome") == "reuse") & F.col("iot_id").isNull()).count() == 0


def test_publish_entities_sends_things_and_datastreams_only(spark):
    out = jobs.publish_entities(spark, frames.data_dir("sf0.001"))
    assert {r.entity_type for r in out.select("entity_type").distinct().collect()} <= {"Thing", "Datastream"}
    sent = out.filter(F.col("url").isNotNull()).collect()
    assert sent and all(r.status == 202 for r in sent)
