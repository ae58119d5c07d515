"""Structured Streaming versions of the consent, audit and matching jobs.

Each stream writes through ``foreachBatch`` into an append-only log with one folder per micro-batch id (or,
for the small hourly counts, a keyed upsert), so a micro-batch replayed after a restart (same batch id, same
rows) only replaces its own folder: exactly-once results on top of Spark's at-least-once batch delivery, with
progress in the query's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mpilake.operators import canonical as C
from mpilake.operators import governance as G
from mpilake.operators import identity as I
from mpilake.operators import tables as TB


def open_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a folder of Parquet files, or over a single Parquet file (watched through a
    one-file pattern, since a file source needs a folder)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if TB.is_file(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", parent).parquet(os.path.join(parent, name[:-1] + "[" + name[-1] + "]"))
    return reader.parquet(path)


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def consent_state_stream(events: DataFrame, log_root: str, checkpoint: str, snapshot_every: int = 50) -> DataFrame:
    """Keep the current consent state per (master, purpose) as events stream in.

    A streaming aggregation keeps, per pair, the maximum (recorded_at, consent_id, granted); no watermark is
    used because an event of any age can still change a pair. In update mode only changed pairs leave each
    micro-batch; they are appended to a log (one folder per batch), and the current state is the latest
    entry per pair, so each micro-batch writes only what changed. Every ``snapshot_every`` batches the reduced
    state is written as a snapshot, so reading the state scans one snapshot plus the batches after it.
    """
    latest = (
        events.where(F.col("purpose").isin(G.VALID_PURPOSES))
        .groupBy("master_patient_id", "purpose")
        .agg(F.max(F.struct("recorded_at", "consent_id", "granted")).alias("e"))
        .select(
            "master_patient_id", "purpose", F.coalesce(F.col("e.granted"), F.lit(False)).alias("granted"),
            F.col("e.recorded_at").alias("recorded_at"), F.col("e.consent_id").alias("consent_id"),
        )
    )

    def record(batch: DataFrame, batch_id: int) -> None:
        TB.append_batch(batch, log_root, batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            TB.write_snapshot(consent_state(batch.sparkSession, log_root), log_root, batch_id)

    _run(latest.writeStream.outputMode("update").foreachBatch(record), checkpoint)
    return consent_state(events.sparkSession, log_root)


def consent_state(spark: SparkSession, log_root: str) -> DataFrame:
    """Current consent state read from the state log: the latest entry per (master, purpose), over the newest
    snapshot and the batches written after it."""
    schema = "master_patient_id string, purpose string, granted boolean, recorded_at timestamp_ntz, consent_id bigint"
    snap = TB.latest_snapshot(spark, log_root)
    log = TB.read_batches(spark, log_root, schema, after=None if snap is None else snap[0])
    if snap is not None:
        log = log.unionByName(spark.read.parquet(snap[1]).select(*log.columns))
    best = log.groupBy("master_patient_id", "purpose").agg(F.max(F.struct("recorded_at", "consent_id", "granted")).alias("e"))
    return best.select("master_patient_id", "purpose", F.col("e.granted").alias("granted"),
                       F.col("e.recorded_at").alias("recorded_at"), F.col("e.consent_id").alias("consent_id"))


def access_audit_stream(requests: DataFrame, users: DataFrame, current: DataFrame, masters: DataFrame, audit_root: str,
                        checkpoint: str) -> DataFrame:
    """Decide every streamed request against fixed users, consent state and masters, and append one audit
    row per request id to an audit log laid out by request day.

    A repeated delivery carries the same request time, so it is looked for only in the log folders of the
    same days; a replayed micro-batch replaces its own folder. Each batch therefore reads and writes a
    bounded slice of the log, however long the log grows.
    """

    def decide(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = G.audit_rows(G.access_decisions(batch, users, current, masters), anonymous=None).withColumn(
            "day", F.date_format("accessed_at", "yyyy-MM-dd")
        ).checkpoint(eager=True)
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        earlier = TB.read_batches(spark, audit_root, before=batch_id)
        if earlier is not None and days:
            seen = earlier.where(F.col("day").isin(days)).select("request_id")
            rows = rows.join(seen, "request_id", "left_anti")
        TB.append_batch(rows, audit_root, batch_id, partition_by=["day"])

    _run(requests.writeStream.foreachBatch(decide), checkpoint)
    return TB.read_batches(requests.sparkSession, audit_root).drop("day")


def hourly_access_counts_stream(requests: DataFrame, counts_root: str, checkpoint: str, lateness: str = "3 days") -> DataFrame:
    """Requests (distinct ids) and unauthenticated requests per tumbling hour and endpoint.

    The watermark trails the newest request time by ``lateness`` (how late rows may be logged), so windows
    stay open for late rows and their state is dropped once no late row can reach them. Repeated deliveries
    are removed by id within the same watermark. Updated windows replace their key in the counts table.
    """
    # Watermarks need a zoned timestamp: the wall-clock time is read in the session time zone (UTC in
    # mpilake sessions) and the window start is turned back into wall-clock time.
    timed = requests.withColumn("_event_time", F.col("requested_at").cast("timestamp"))
    deduped = timed.withWatermark("_event_time", lateness).dropDuplicates(["request_id", "_event_time"])
    counts = deduped.groupBy(F.window("_event_time", "1 hour").alias("w"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("api_key").isNull()).alias("unauthenticated")
    ).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), "endpoint", F.col("requests").cast("long"), F.col("unauthenticated").cast("long")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        TB.upsert(counts_root, batch, ["window_start", "endpoint"])

    _run(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return TB.read_current(requests.sparkSession, counts_root)


def patient_arrival_matching(arrivals: DataFrame, decisions_root: str, checkpoint: str, spec: I.MatchSpec = I.CIN_PROFILE) -> DataFrame:
    """Match canonical records to masters as they arrive; unmatched ones become new masters.

    Each micro-batch is resolved together with the records already decided: earlier decisions are kept as
    they are (masters never change), new records are visited after them in arrival order and their masters
    are numbered after the existing ones. Records already decided are ignored, so replays change nothing.
    """

    def match(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = TB.read_batches(spark, decisions_root, before=batch_id)
        fresh = TB.one_per_key(batch, ["source_system", "source_patient_id"])
        if known is not None:
            fresh = fresh.join(known.select("source_system", "source_patient_id"), ["source_system", "source_patient_id"], "left_anti")
        fresh = fresh.checkpoint(eager=True)
        if fresh.isEmpty():
            return
        prior = None
        offset = 0
        if known is not None:
            masters = known.where(F.col("method") == "new_master")
            offset = masters.count()
            prior = masters.join(TB.read_batches(spark, decisions_root + "_records", before=batch_id), ["source_system", "source_patient_id"])
        decided = I.resolve_incremental(fresh, prior, offset, spec)
        TB.append_batch(decided, decisions_root, batch_id)
        TB.append_batch(fresh.select(*C.CANONICAL_COLUMNS), decisions_root + "_records", batch_id)

    _run(arrivals.writeStream.foreachBatch(match), checkpoint)
    return TB.read_batches(arrivals.sparkSession, decisions_root)
