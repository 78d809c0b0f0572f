"""Incremental loads as Structured Streaming queries over a landing folder of export files.

Each flow reads new files as they land (``trigger(availableNow=True)`` processes
everything present and stops; a processing-time trigger keeps it running) and
hands each micro-batch to an idempotent ``foreachBatch`` sink. Progress lives in
a checkpoint folder, so a restart resumes where it stopped, and a replayed batch
changes nothing: appends skip stored keys, per-batch side outputs are rewritten
under the batch id, and merges are functions of (stored state, batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerscope import config, schemas
from readerscope.operators import identity as idn
from readerscope.operators import loads as ld
from readerscope.sources import checkpointed, path_exists
from readerscope.sources.lasting import BucketedTable


def _read(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schemas.SCHEMAS[table]).parquet(path).select(*schemas.columns(table))


def _run(writer, available_now: bool, processing_time: str | None):
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def stream_web_events(spark: SparkSession, landing: str, users: DataFrame, out: str,
                      lateness_days: int = config.LATENESS_DAYS, files_per_trigger: int = 1,
                      available_now: bool = True, processing_time: str | None = None) -> DataFrame:
    """Ingest web exports exactly once as they land; rows older than the lateness limit go to backfill.

    A row is late when it was loaded (``created_at``) more than ``lateness_days``
    after it happened. On-time rows pass the constraint checks (rejects go to
    quarantine), skip event ids already stored and are appended by event date.
    Returns the events table (for a continuous trigger, its current state).
    """
    target, backfill = f"{out}/web_events", f"{out}/backfill"
    rejects, checkpoint = f"{out}/quarantine", f"{out}/_checkpoints/web_events"
    source = (spark.readStream.schema(schemas.SCHEMAS["web_events"])
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))
    limit = F.make_dt_interval(days=F.lit(lateness_days))
    late = F.coalesce(F.col("created_at") > F.col("event_timestamp") + limit, F.lit(False))

    def sink(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            batch.filter(late).write.mode("overwrite").parquet(f"{backfill}/batch={epoch}")
            accepted, rejected = ld.prepare_export(batch.filter(~late), "web_events", users)
            rejected.write.mode("overwrite").parquet(f"{rejects}/batch={epoch}")
            sizes = ld.partition_sizes(accepted, "event_date")
            if sizes:
                stored = _read(spark, target, "web_events")
                rows = ld.new_rows_in_place(accepted, stored, "event_id", "event_date", list(sizes))
                if rows is not None:
                    # A file of an export spans few dates, so its rows are written from where they are.
                    ld.append_rows(rows, target, "event_date")
                else:
                    rows = ld.new_rows(accepted, stored, "event_id", "event_date", list(sizes))
                    ld.append_rows(rows, target, "event_date", sizes, key="event_id")
        finally:
            batch.unpersist()

    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    _run(writer, available_now, processing_time)
    return _read(spark, target, "web_events")


def stream_identity_bridge(spark: SparkSession, landing: str, bridge: BucketedTable, checkpoint: str,
                           files_per_trigger: int = 1, available_now: bool = True,
                           processing_time: str | None = None) -> DataFrame:
    """Grow the bridge from newly landed web events only; each batch rewrites just the buckets of the browsers it names.

    The merge is the batch form (stored bridge + these events), so one batch over
    everything equals the batch build, and replaying a batch leaves it unchanged. Ids that
    have not signed in yet wait in a table beside the bridge with their first and last event, and bring
    those times along when they do. Both tables change in one step.
    """
    waiting = BucketedTable(bridge.tables, f"{bridge.name}_not_signed_in", "user_pseudo_id", bridge.buckets)
    source = (spark.readStream.schema(schemas.SCHEMAS["web_events"])
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))

    def sink(batch: DataFrame, epoch: int) -> None:
        # Few rows a browser are left, so the batch is read once.
        events = checkpointed(batch.groupBy("user_pseudo_id", "user_id").agg(
            F.array_distinct(F.array(F.min("event_timestamp"), F.max("event_timestamp"))).alias("times"))
            .select("user_pseudo_id", "user_id", F.explode("times").alias("event_timestamp")))
        touched = bridge.touched(events)
        if not touched:
            return
        earlier, everything, stored = waiting.read(touched), bridge.read(), bridge.read(touched)
        if earlier is not None:
            events = events.unionByName(earlier)
        if stored is None:
            stored = spark.createDataFrame([], schemas.SCHEMAS["identity_bridge"]).select(*idn.BRIDGE_COLUMNS)
        last = everything.agg(F.max("bridge_id")).first()[0] if everything is not None else None
        grown = checkpointed(idn.build_identity_bridge(stored, events, last_id=last or 0))
        times = events.join(grown.select("user_pseudo_id"), "user_pseudo_id", "left_anti").groupBy("user_pseudo_id").agg(
            F.array_distinct(F.array(F.min("event_timestamp"), F.max("event_timestamp"))).alias("times"))
        unsigned = times.select("user_pseudo_id", F.lit(None).cast("long").alias("user_id"),
                                F.explode("times").alias("event_timestamp"))
        (added, removed), (more, gone) = bridge.stage(grown, touched), waiting.stage(unsigned, touched)
        bridge.tables.finish(f"{bridge.name}, batch {epoch}", added | more, removed + gone)

    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    _run(writer, available_now, processing_time)
    return bridge.read()


STATE_COLUMNS = ("change_id", "user_id", "plan_id", "status", "amount", "billing_cycle_count",
                 "next_billing_date", "started_at", "canceled_at", "payment_method", "updated_at")


def stream_subscription_state(spark: SparkSession, landing: str, state: BucketedTable, checkpoint: str,
                              files_per_trigger: int = 1, available_now: bool = True,
                              processing_time: str | None = None) -> DataFrame:
    """Keep the latest state of every subscription from the billing change stream.

    A streaming aggregation keeps, per subscription, the maximum of
    (``updated_at``, ``change_id``, state): arrival order plays no part, a late
    older change never wins, and replayed copies change nothing. Each batch's
    updated rows replace their stored rows; buckets without an updated subscription keep their files.
    """
    source = (spark.readStream.schema(schemas.SCHEMAS["subscription_updates"])
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))
    latest = source.groupBy("subscription_id").agg(
        F.max(F.struct("updated_at", "change_id", *[c for c in STATE_COLUMNS if c not in ("updated_at", "change_id")]))
        .alias("s"))
    columns = ["subscription_id", *STATE_COLUMNS]

    def sink(batch: DataFrame, epoch: int) -> None:
        updated = batch.select("subscription_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS])
        updated = checkpointed(updated.select(*columns))
        touched = state.touched(updated)
        if not touched:
            return
        stored = state.read(touched)
        merged = updated if stored is None else stored.join(
            updated.select("subscription_id"), "subscription_id", "left_anti").select(*columns).unionByName(updated)
        added, removed = state.stage(merged, touched)
        state.tables.finish(f"{state.name}, batch {epoch}", added, removed)

    writer = latest.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    _run(writer, available_now, processing_time)
    return state.read().select(*columns)
