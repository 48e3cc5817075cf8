"""Watch heartbeats: clean intervals, samples and simple viewing aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import account_sample
from ..functions.text import norm, null_if_missing, view_language


def clean_watch_events(events: DataFrame) -> DataFrame:
    """Add the watched interval and validity to raw heartbeats.

    ``end_s`` is whole epoch seconds of the client end time when present, else of the event
    timestamp; ``label_end_s`` caps it at receipt time; ``start_s = end_s - watch_time``.
    Daily rollups count a watch time of a day or more as 0. Rows are kept whether valid or not.
    """
    end_s = F.coalesce(F.floor(F.col("ts_occurred_ms") / 1000).cast("bigint"),
                       F.unix_seconds(F.col("timestamp")))
    return (events
            .withColumn("end_s", end_s)
            .withColumn("label_end_s", F.least(F.col("end_s"), F.unix_seconds(F.col("received_at"))))
            .withColumn("start_s", F.col("end_s") - F.col("watch_time"))
            .withColumn("daily_watch_time",
                        F.when(F.col("watch_time") >= 86400, F.lit(0.0)).otherwise(F.col("watch_time")))
            .withColumn("valid", F.coalesce(
                F.col("dw_d_id").isNotNull() & F.col("content_id").isNotNull()
                & F.col("watch_time").isNotNull() & (F.col("watch_time") > 0), F.lit(False))))


def watch_event_cleaning(events: DataFrame) -> DataFrame:
    """One row per heartbeat with its interval, daily watch time and validity flag."""
    return clean_watch_events(events).select(
        "dw_d_id", "dw_p_id", "content_id", "cd", "end_s", "label_end_s", "start_s", "daily_watch_time", "valid")


def views(events: DataFrame, end_col: str = "end_s") -> DataFrame:
    """Valid watch intervals with trimmed lower-case keys, ready to meet ad breaks."""
    cleaned = clean_watch_events(events).where("valid")
    return cleaned.select(
        "dw_d_id", "dw_p_id", "content_id", "cd", "user_segments",
        F.col("start_s"), F.col(end_col).alias("end_s"),
        view_language().alias("language"),
        norm("platform").alias("platform"), norm("country").alias("country"),
        norm("city").alias("city"), norm("state").alias("state"))


def sample_accounts_by_suffix(events: DataFrame) -> DataFrame:
    """Per day, the 25% account sample's rows, devices and watch time, scaled back by four."""
    kept = events.where(account_sample("dw_p_id") & F.col("dw_p_id").isNotNull())
    return kept.groupBy("cd").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("dw_d_id").alias("devices"),
        (F.lit(4.0) * F.sum("watch_time")).alias("watch_time"),
    ).withColumn("est_devices", F.col("devices") * 4)


def content_availability(events: DataFrame) -> DataFrame:
    """Sorted distinct languages and platforms seen per content."""
    lang = norm("language")
    plat = norm("platform")
    return events.groupBy("content_id").agg(
        F.array_sort(F.collect_set(F.when(~lang.isin("", "na", "unknown language"), lang))).alias("languages"),
        F.array_sort(F.collect_set(F.when(plat != "", plat))).alias("platforms"))


def geo_repair(events: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Repair each distinct raw (city, state) pair to a valid pair, the city's usual state, or 'other'."""
    c = null_if_missing(norm("city"), ("", "na"))
    s = null_if_missing(norm("state"), ("", "na"))
    rows = events.select(F.col("city").alias("raw_city"), F.col("state").alias("raw_state"),
                         c.alias("c"), s.alias("s"))
    pairs = rows.groupBy("raw_city", "raw_state", "c", "s").agg(F.count(F.lit(1)).alias("n"))
    city_rows = pairs.where("c is not null").groupBy("c").agg(F.sum("n").alias("city_n"))
    known = (pairs.where("c is not null and s is not null").groupBy("c", "s").agg(F.sum("n").alias("pair_n"))
             .join(city_rows, "c"))
    valid = known.where(F.col("pair_n") >= F.lit(min_share) * F.col("city_n")).select("c", "s", F.lit(True).alias("ok"))
    default = known.groupBy("c").agg(
        F.min_by("s", F.struct(-F.col("pair_n"), F.col("s"))).alias("default_state"))
    out = (pairs.select("raw_city", "raw_state", "c", "s").distinct()
           .join(valid, ["c", "s"], "left").join(default, "c", "left"))
    return out.select(
        F.col("raw_city").alias("city"), F.col("raw_state").alias("state"),
        F.when(F.col("ok"), F.col("c")).when(F.col("default_state").isNotNull(), F.col("c"))
         .otherwise(F.lit("other")).alias("repaired_city"),
        F.when(F.col("ok"), F.col("s")).when(F.col("default_state").isNotNull(), F.col("default_state"))
         .otherwise(F.lit("other")).alias("repaired_state"))
