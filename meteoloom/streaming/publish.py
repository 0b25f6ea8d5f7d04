"""Publish new and corrected observations from a stream, never twice.

Each micro-batch of the observation log is folded into a state table (the
current observations, see ``meteoloom.streaming.ingest``). Only the keys the
micro-batch touched are re-planned: their current value is routed, coerced
and compared with what the service is known to hold, which is the service
snapshot overlaid with a ledger of every request this stream has already
made. So a replayed micro-batch, an overlapping poll or a repeated delivery
finds its value already known and sends nothing; a later correction finds a
different value and sends an update.

The ledger is a Parquet table with one folder per micro-batch id. Before a
micro-batch sends anything, it writes the requests that it is going to make to
a log beside the ledger. A stream that stops between sending and recording runs
the micro-batch again after its restart. It then finds the log and makes just
those requests, each create only if the service does not hold it yet, so every
reading is posted once however often the stream stops.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoloom import paths
from meteoloom.operators.reconcile import first_existing_observations
from meteoloom.plans.publish import observation_requests, plan_current
from meteoloom.sinks import observation_store as store
from meteoloom.sinks.service import Delivery

KEY = store.KEY
LEDGER_COLUMNS = ("datastream_iot_id", "phenomenon_time", "result_json", "outcome", "method", "url",
                  "status", "iot_id", "error")
LEDGER_SCHEMA = ("datastream_iot_id long, phenomenon_time timestamp, result_json string, outcome string, "
                 "method string, url string, status int, iot_id long, error string, stream string, batch_id long")


@dataclass
class PublishContext:
    """Static inputs and folders of one publishing stream."""
    headers: DataFrame
    entities: DataFrame
    triples: DataFrame
    sta_observations: DataFrame
    state_table: str
    ledger: str
    delivery: Delivery
    allowed: list[str] | None = None
    blocked: list[str] | None = None


def request_log(ledger: str) -> str:
    """Folder of the requests that micro-batches intended to make."""
    return f"{ledger.rstrip('/')}-requests"


def known_observations(spark: SparkSession, sta_observations: DataFrame, ledger: str,
                       wanted: Column | None = None) -> DataFrame:
    """One known observation per (Datastream, instant): the value this stream
    last sent if it sent one, else the service snapshot's first; the id is
    the snapshot's, or the one the service returned for our POST. Only
    instants that are ``wanted`` are read; all, if it is not given."""
    wanted = F.lit(True) if wanted is None else wanted
    snapshot = first_existing_observations(sta_observations.filter(wanted))
    if not paths.exists(spark, ledger):
        return snapshot
    sent = (read_ledger(spark, ledger)
            .filter(F.col("error").isNull() & wanted)
            .withColumn("sent_order", F.struct("batch_id", "stream"))
            .groupBy("datastream_iot_id", "phenomenon_time")
            .agg(F.max(F.struct("sent_order", "result_json")).alias("last"),
                 F.max("iot_id").alias("sent_iot_id")))
    both = snapshot.join(sent, ["datastream_iot_id", "phenomenon_time"], "full")
    return both.select(
        "datastream_iot_id", "phenomenon_time",
        F.coalesce(F.col("existing_iot_id"), F.col("sent_iot_id")).alias("existing_iot_id"),
        F.coalesce(F.col("last.result_json"), F.col("existing_result")).alias("existing_result"),
        F.when(F.col("last").isNotNull(), F.col("phenomenon_time"))
        .otherwise(F.col("existing_result_time")).alias("existing_result_time"))


def publish_batch(ctx: PublishContext, checkpoint: str):
    """``foreachBatch`` function: fold, re-plan the touched keys, send, record.

    Ledger entries go to ``stream=<checkpoint hash>/batch_id=<id>``: the
    same micro-batch of the same stream always lands in the same folder."""
    stream_key = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]

    def intended(batch: DataFrame) -> DataFrame:
        """The requests that bring the service up to date with a micro-batch."""
        spark = batch.sparkSession
        store.fold_log_rows(spark, batch, ctx.state_table)
        span = batch.agg(F.unix_micros(F.min("phenomenon_time")), F.unix_micros(F.max("phenomenon_time"))).first()
        in_span = F.col("phenomenon_time").between(*[F.timestamp_micros(F.lit(end).cast("long")) for end in span])
        touched = batch.select(*KEY).distinct()
        current = (spark.read.parquet(ctx.state_table).select(*KEY, "result")
                   .filter(in_span).join(touched, list(KEY), "left_semi"))
        known = known_observations(spark, ctx.sta_observations, ctx.ledger, in_span)
        plan = plan_current(current, ctx.headers, ctx.entities, ctx.triples, ctx.allowed, ctx.blocked, known,
                            delivered=batch)
        return observation_requests(plan)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        entry = f"stream={stream_key}/batch_id={batch_id}"
        if paths.exists(spark, f"{ctx.ledger.rstrip('/')}/{entry}/_SUCCESS"):
            return   # recorded in full, but the stream stopped before it noted that
        log = f"{request_log(ctx.ledger)}/{entry}"
        resumed = paths.exists(spark, f"{log}/_SUCCESS")
        if not resumed:
            intended(batch).write.mode("overwrite").parquet(log)
        requests = spark.read.parquet(log)
        # An update of an observation whose id is not known yet (its create
        # went to an outbox) cannot be addressed; it is recorded as waiting
        # and settled by a publication against a fresh service snapshot.
        responses = ctx.delivery(spark, requests.filter(F.col("url").isNotNull()), f"{stream_key}-{batch_id}", resumed)
        waiting = (requests.filter(F.col("url").isNull())
                   .withColumn("status", F.lit(None).cast("int"))
                   .withColumn("iot_id", F.lit(None).cast("long"))
                   .withColumn("error", F.lit("observation id not known yet")))
        (responses.select(*LEDGER_COLUMNS).unionByName(waiting.select(*LEDGER_COLUMNS))
         .write.mode("overwrite").parquet(f"{ctx.ledger.rstrip('/')}/{entry}"))
    return run


def start_publish(log_stream: DataFrame, ctx: PublishContext, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start publishing ``log_stream``; progress is kept in ``checkpoint``."""
    writer = log_stream.writeStream.foreachBatch(publish_batch(ctx, checkpoint)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Every request the stream made, with its micro-batch id."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
