"""Streaming jobs over watch heartbeats and ad events.

Heartbeats arrive in receipt order. A row is late when its event time is more than the lateness
bound behind the largest event time of the rows received before it; late rows are counted and
ignored. Each job has two forms:

* a batch form (``*_final``) that computes the final result of the stream exactly from the
  stored table, used for reports and to check the stream, and
* a Structured Streaming form (``run_*``) that reads new files as they land and processes each
  micro-batch with ``foreachBatch``. Every micro-batch writes its partial rows under its batch id
  with an overwrite, and its watermark state beside them, so a restarted query that replays a
  batch rewrites the same folder instead of counting it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.windows import running_max_before
from ..operators.adevents import placement as placement_of
from ..operators.overlap import overlap_join
from ..operators.watch import clean_watch_events, views
from ..sources.sinks import path_exists
from ..sources.tables import SCHEMAS

LATENESS_SECONDS = 2 * 3600


def flag_late(events: DataFrame, lateness_s: int = LATENESS_SECONDS, carried_max=None) -> DataFrame:
    """Add ``late``: event time below (largest event time received strictly earlier - lateness)."""
    with_prev = running_max_before(events, "received_at", "timestamp", "_prev_max")
    prev = F.col("_prev_max")
    if carried_max is not None:
        prev = F.greatest(prev, F.lit(carried_max).cast("timestamp"))
    return with_prev.withColumn(
        "late", F.coalesce(F.col("timestamp") < prev - F.expr(f"INTERVAL {lateness_s} SECONDS"), F.lit(False))).drop("_prev_max")


def content_inventory_rows(accepted: DataFrame, breaks: DataFrame) -> DataFrame:
    """(content_id, cd, dw_d_id, ad_time) overlap rows of accepted heartbeats (all accounts)."""
    pairs = overlap_join(views(accepted), breaks)
    return pairs.select("content_id", "cd", "dw_d_id", "ad_time")


def content_inventory_final(events: DataFrame, breaks: DataFrame) -> DataFrame:
    """Final live ad seconds and reach per content and day of the watch stream."""
    flagged = flag_late(events)
    rows = content_inventory_rows(flagged.where(~F.col("late")).drop("late"), breaks)
    return rows.groupBy("content_id", "cd").agg(F.sum("ad_time").alias("ad_time"), F.countDistinct("dw_d_id").alias("reach"))


def late_rows_per_day(events: DataFrame) -> DataFrame:
    return flag_late(events).where("late").groupBy("cd").agg(F.count(F.lit(1)).alias("late_rows"))


def _viewed_minutes(accepted: DataFrame, live_ids: DataFrame) -> DataFrame:
    """(content_id, dw_d_id, first, last): the UTC minutes since 1970 that an interval overlaps by more than 0 seconds."""
    v = clean_watch_events(accepted).where("valid").join(live_ids, "content_id", "left_semi")
    first = F.floor(F.col("start_s") / 60).cast("bigint")
    last = (F.ceil(F.col("end_s") / 60) - 1).cast("bigint")
    return v.where(F.col("end_s") > F.col("start_s")).select("content_id", "dw_d_id", first.alias("first"), F.greatest(first, last).alias("last"))


def concurrency_rows(accepted: DataFrame, live_ids: DataFrame) -> DataFrame:
    """(content_id, minute, dw_d_id) for every UTC minute an interval overlaps by more than 0 seconds."""
    return _viewed_minutes(accepted, live_ids).select("content_id", "dw_d_id", F.explode(F.sequence("first", "last")).alias("_m")).select(
        "content_id", F.timestamp_seconds(F.col("_m") * 60).alias("minute"), "dw_d_id")


def concurrency_final(events: DataFrame, live_ids: DataFrame) -> DataFrame:
    """Distinct devices per live content and minute.

    Devices are counted where they begin and stop to watch, so a long interval costs no more than a short one. Of each interval only the
    minutes after the device's earlier ones are new.
    """
    flagged = flag_late(events)
    viewed = _viewed_minutes(flagged.where(~F.col("late")).drop("late"), live_ids)
    earlier = Window.partitionBy("content_id", "dw_d_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    new = viewed.withColumn("first", F.greatest("first", F.max("last").over(earlier) + 1)).where("first <= last")
    changes = new.select("content_id", F.inline(F.array(
        F.struct(F.col("first").alias("_m"), F.lit(1).alias("change")), F.struct((F.col("last") + 1).alias("_m"), F.lit(-1).alias("change")))))
    in_order = Window.partitionBy("content_id").orderBy("_m")
    counts = changes.groupBy("content_id", "_m").agg(F.sum("change").alias("change")).select(
        "content_id", "_m", F.sum("change").over(in_order).alias("devices"), F.lead("_m").over(in_order).alias("_next")).where("devices > 0")
    return counts.select("content_id", F.explode(F.sequence(F.col("_m"), F.col("_next") - 1)).alias("_m"), "devices").select(
        "content_id", F.timestamp_seconds(F.col("_m") * 60).alias("minute"), "devices")


def ad_opportunity_rows(events: DataFrame) -> DataFrame:
    return events.select("cd", "hr", placement_of("ad_placement").alias("placement"), "request_id", "break_id", "dw_d_id")


def ad_opportunities_final(rows: DataFrame) -> DataFrame:
    """Hourly opportunities, distinct breaks and distinct devices per placement."""
    return rows.groupBy("cd", "hr", "placement").agg(
        F.count(F.lit(1)).alias("opportunities"), F.count_distinct("request_id", "break_id").alias("breaks"),
        F.countDistinct("dw_d_id").alias("devices"))


def _carried_max(spark: SparkSession, state_path: str, batch_id: int):
    if not path_exists(spark, state_path):
        return None
    st = spark.read.parquet(state_path).where(F.col("batch_id") < batch_id)
    return st.agg(F.max("max_ts")).first()[0]


def _keep_max(spark: SparkSession, flagged: DataFrame, state_path: str, batch_id: int) -> None:
    """Remember the largest event time up to this batch, so that a restarted stream knows its watermark."""
    (flagged.agg(F.max("timestamp").alias("max_ts")).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").partitionBy("batch_id").option("partitionOverwriteMode", "dynamic").parquet(state_path))


def run_content_inventory_stream(spark: SparkSession, source: str, breaks: DataFrame, sink: str,
                                 checkpoint: str, max_files_per_trigger: int = 1):
    """Process watch-event files as they land; partial overlap rows per micro-batch go to ``sink``.

    Returns the finished query (trigger ``availableNow``); read the result with
    :func:`read_content_inventory`.
    """
    src = (spark.readStream.schema(SCHEMAS["watch_events"]).option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(source))
    rows_path, state_path = f"{sink.rstrip('/')}/rows", f"{sink.rstrip('/')}/state"

    def batch(df: DataFrame, batch_id: int) -> None:
        carried = _carried_max(spark, state_path, batch_id)
        flagged = flag_late(df, carried_max=carried).cache()
        out = content_inventory_rows(flagged.where(~F.col("late")).drop("late"), breaks)
        out.write.mode("overwrite").parquet(f"{rows_path}/batch_id={batch_id}")
        (flagged.where("late").groupBy("cd").agg(F.count(F.lit(1)).alias("late_rows"))
         .write.mode("overwrite").parquet(f"{sink.rstrip('/')}/late/batch_id={batch_id}"))
        _keep_max(spark, flagged, state_path, batch_id)
        flagged.unpersist()

    q = src.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def read_content_inventory(spark: SparkSession, sink: str) -> DataFrame:
    rows = spark.read.parquet(f"{sink.rstrip('/')}/rows")
    return rows.groupBy("content_id", "cd").agg(F.sum("ad_time").alias("ad_time"), F.countDistinct("dw_d_id").alias("reach"))


def run_concurrency_stream(spark: SparkSession, source: str, live_ids: DataFrame, sink: str, checkpoint: str,
                           max_files_per_trigger: int = 1, lateness_s: int = LATENESS_SECONDS):
    """Count concurrent devices per live content and minute as watch-event files land.

    A minute is emitted once the watermark (largest event time less ``lateness_s``) has passed its end. A heartbeat may
    still report viewing that began before: the minutes it changes are then emitted anew, and the newest count holds.
    Each micro-batch writes its devices and its counts under its batch id, so a replayed batch rewrites its own folders.
    Read the counts with :func:`read_concurrency`.
    """
    src = (spark.readStream.schema(SCHEMAS["watch_events"]).option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(source))
    base = sink.rstrip("/")
    rows_path, state_path = f"{base}/rows", f"{base}/state"

    def batch(df: DataFrame, batch_id: int) -> None:
        carried = _carried_max(spark, state_path, batch_id)
        flagged = flag_late(df, lateness_s, carried).cache()
        rows = concurrency_rows(flagged.where(~F.col("late")).drop("late"), live_ids).distinct()
        (rows.withColumn("day", F.to_date("minute")).repartition("day", F.pmod(F.hash("minute"), F.lit(16)))
         .write.mode("overwrite").partitionBy("day").parquet(f"{rows_path}/batch_id={batch_id}"))
        _keep_max(spark, flagged, state_path, batch_id)
        flagged.unpersist()
        newest = _carried_max(spark, state_path, batch_id + 1)
        closed = _closed_before(newest, lateness_s)
        held = _device_minutes(spark, rows_path).where(F.col("batch_id") <= batch_id)
        # Minutes that closed with this batch, and closed ones that it changed. Only their days are read.
        opened = F.lit(True) if carried is None else ~_closed_before(carried, lateness_s)
        changed = held.where((F.col("batch_id") == batch_id) & closed).select("content_id", "minute")
        due = changed.union(held.where(closed & opened).select("content_id", "minute")).distinct()
        span = due.agg(F.min(F.to_date("minute")), F.max(F.to_date("minute"))).first()
        (held.where(F.col("day").between(*span)).join(due, ["content_id", "minute"], "left_semi")
         .groupBy("content_id", "minute").agg(F.countDistinct("dw_d_id").alias("devices"))
         .write.mode("overwrite").parquet(f"{base}/minutes/batch_id={batch_id}"))

    q = src.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _closed_before(max_ts, lateness_s: int):
    """Whether a minute ended before the watermark that belongs to the largest event time ``max_ts``."""
    return F.col("minute") + F.expr(f"INTERVAL {60 + lateness_s} SECONDS") <= F.lit(max_ts).cast("timestamp")


def _device_minutes(spark: SparkSession, rows_path: str) -> DataFrame:
    schema = "content_id string, minute timestamp, dw_d_id string, batch_id long, day date"
    return spark.read.schema(schema).option("basePath", rows_path).parquet(rows_path)


def read_concurrency(spark: SparkSession, sink: str, ended: bool = False) -> DataFrame:
    """The newest count of every emitted minute, or with ``ended`` of all minutes, as if no heartbeat could come any more."""
    base = sink.rstrip("/")
    if ended:
        return (_device_minutes(spark, f"{base}/rows").groupBy("content_id", "minute")
                .agg(F.countDistinct("dw_d_id").alias("devices")))
    emitted = spark.read.schema("content_id string, minute timestamp, devices long, batch_id long").parquet(f"{base}/minutes")
    return emitted.groupBy("content_id", "minute").agg(F.max_by("devices", "batch_id").alias("devices"))


def run_ad_opportunity_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              max_files_per_trigger: int = 1):
    """Every ad event is accepted whatever its arrival order; per-batch rows are kept under the batch id."""
    src = (spark.readStream.schema(SCHEMAS["ad_events"]).option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(source))

    def batch(df: DataFrame, batch_id: int) -> None:
        ad_opportunity_rows(df).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/rows/batch_id={batch_id}")

    q = src.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def read_ad_opportunities(spark: SparkSession, sink: str) -> DataFrame:
    return ad_opportunities_final(spark.read.parquet(f"{sink.rstrip('/')}/rows").drop("batch_id"))
