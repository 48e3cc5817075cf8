"""Cohort measurement: cohort keys from segment text and ad seconds per cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import account_sample
from ..functions.segments import cohort_key, comma_tags, decode_cohort, segment_tags
from ..session import materialize
from .breaks import normalize_breaks
from .overlap import overlap_join
from .watch import views as watch_views

COHORT_DIMS = ["content_id", "playout_id", "language", "platform", "country", "city", "state", "cohort"]


def with_cohort(df: DataFrame, device_values: list[str], text_col: str = "user_segments",
                out: str = "cohort") -> DataFrame:
    """Add the canonical cohort key parsed from a JSON segment text column."""
    return df.withColumn(out, cohort_key(segment_tags(text_col), device_values))


def parse_cohort_tags(events: DataFrame, device_values: list[str]) -> DataFrame:
    """One row per distinct segment text with its cohort key and decoded parts."""
    distinct = events.select("user_segments").distinct()
    keyed = with_cohort(distinct, device_values)
    parts = decode_cohort(F.col("cohort"), device_values)
    return keyed.select("user_segments", "cohort", *[v.alias(k) for k, v in parts.items()])


def device_fallback_cohorts(ad_events: DataFrame, device_values: list[str]) -> DataFrame:
    """Per day and device, the longest (then smallest) cohort key among its ad events' segment lists."""
    keyed = (ad_events.where(F.col("dw_d_id").isNotNull())
             .select("cd", "dw_d_id", cohort_key(comma_tags("user_segment"), device_values).alias("k"))
             .where(F.col("k").isNotNull()))
    return keyed.groupBy("cd", "dw_d_id").agg(
        F.min_by("k", F.struct(-F.length("k"), F.col("k"))).alias("fallback_cohort"))


def cohort_inventory(watch_events: DataFrame, break_log: DataFrame, ad_events: DataFrame,
                     device_values: list[str]) -> DataFrame:
    """Daily ad seconds and distinct devices per content, playout and cohort tuple, on the 25% account sample.

    Views meet the breaks first and are summed per device and segment text. Tags are then parsed once for each such
    row, and only there a missing cohort is filled from the device's ad events of that day.
    """
    # The typed breaks feed both the bin spans and the join; materialising them parses the log once.
    pairs = overlap_join(watch_views(watch_events.where(account_sample("dw_p_id"))), materialize(normalize_breaks(break_log)))
    dims = ["cd", *COHORT_DIMS[:-1]]
    per_device = pairs.groupBy(*dims, "dw_d_id", "user_segments").agg(F.sum("ad_time").alias("ad_time"))
    keyed = with_cohort(per_device, device_values).join(
        device_fallback_cohorts(ad_events, device_values), ["cd", "dw_d_id"], "left")
    own = F.when(F.col("cohort") != "", F.col("cohort"))
    return (keyed.withColumn("cohort", F.coalesce(own, "fallback_cohort", "cohort")).groupBy(*dims, "cohort")
            .agg(F.sum("ad_time").alias("ad_time"), F.countDistinct("dw_d_id").alias("reach")))


def cohort_watch_time(events: DataFrame, match_catalogue: DataFrame, device_values: list[str]) -> DataFrame:
    """Watch time and distinct devices per day, cricket flag and decoded demographic cohort."""
    from .watch import clean_watch_events
    valid = clean_watch_events(events).where("valid")
    live_ids = match_catalogue.select(F.col("contentid").alias("content_id")).distinct().withColumn("is_cricket", F.lit(True))
    keyed = with_cohort(valid, device_values)
    parts = decode_cohort(F.col("cohort"), device_values)
    rows = keyed.join(live_ids, "content_id", "left").select(
        "cd", F.coalesce("is_cricket", F.lit(False)).alias("is_cricket"),
        *[F.coalesce(v, F.lit("")).alias(k) for k, v in parts.items()], "daily_watch_time", "dw_d_id")
    return rows.groupBy("cd", "is_cricket", "gender", "age", "nccs", "device").agg(
        F.sum("daily_watch_time").alias("watch_time"), F.countDistinct("dw_d_id").alias("reach"))
