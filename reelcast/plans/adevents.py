"""Jobs over ad-opportunity events: pre-roll cohorts, placement series, samples and targeting index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import adevents as ad
from ..operators.targeting_config import device_price_buckets
from ..session import checkpoint_dir
from ..sources import sinks
from ..sources.tables import read_table
from .params import busiest_day


def _day_or_default(spark, root, day):
    return day or busiest_day(spark, root, "ad_events")


def preroll_cohort_daily(spark: SparkSession, root: str, run_date: str | None = None,
                         output: str | None = None) -> DataFrame:
    """Live pre-roll opportunities and reach per normalised dimension tuple for one day."""
    day = _day_or_default(spark, root, run_date)
    out = ad.preroll_cohorts(read_table(spark, root, "ad_events").where(F.col("cd") == day))
    if output:
        sinks.write_day_once(spark, lambda: out, output, day)
    return out


def placement_daily_inventory(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Daily distinct-break series per placement; with ``output`` only unwritten days are written."""
    series = ad.placement_inventory(read_table(spark, root, "ad_events"))
    if output:
        # One job writes every day not yet in the target; dynamic partition overwrite commits the
        # new day folders atomically, so a day folder that exists is complete.
        fresh = series
        if sinks.path_exists(spark, output):
            done = spark.read.parquet(output).select("ds").distinct()
            fresh = series.join(done, "ds", "left_anti")
        sinks.write_table(fresh, output, partition_by=["ds"])
    return series


def preroll_content_inventory(spark: SparkSession, root: str) -> DataFrame:
    return ad.preroll_inventory(read_table(spark, root, "ad_events"))


def _catalogue(spark, root):
    return ad.catalogue_union(read_table(spark, root, "ondemand_catalogue"), read_table(spark, root, "match_catalogue"))


def ad_event_enrichment(spark: SparkSession, root: str) -> DataFrame:
    ev = read_table(spark, root, "ad_events").select("adv_id", "dw_d_id", "request_id", "break_id", "content_id", "cd")
    return ad.enrich_with_catalogue(ev, _catalogue(spark, root)).select(
        "adv_id", "dw_d_id", "request_id", "break_id", "content_id", "cd", "genre", "show_id", "title", "channel")


def device_normalization(spark: SparkSession, root: str) -> DataFrame:
    return ad.normalize_device(read_table(spark, root, "ad_events")).select(
        "request_id", "break_id", "carrier", "model", "platform")


def targeting_tag_extraction(spark: SparkSession, root: str) -> DataFrame:
    buckets = device_price_buckets(read_table(spark, root, "targeting_config"))
    return ad.extract_targeting(read_table(spark, root, "ad_events"), buckets).select(
        "request_id", "break_id", "nccs", "device_price", "third_party", "custom")


def sample_devices_by_hash(spark: SparkSession, root: str) -> DataFrame:
    return ad.flag_samples(read_table(spark, root, "ad_events")).select(
        "request_id", "break_id", "adv_id", "in_4", "in_100", "in_300")


def ondemand_ad_sampling(spark: SparkSession, root: str, run_date: str | None = None,
                         output: str | None = None) -> DataFrame:
    """Nested 1/4, 1/100 and 1/300 samples of a day's ad opportunities, compacted for targeting.

    With ``output`` each rate is written as its own table for the day, and the count of rows
    dropped for invalid ids is written beside them.
    """
    day = _day_or_default(spark, root, run_date)
    events = read_table(spark, root, "ad_events").where(F.col("cd") == day)
    buckets = device_price_buckets(read_table(spark, root, "targeting_config"))
    out = ad.compact_samples(events, _catalogue(spark, root), buckets)
    if output:
        for m in ad.SAMPLE_MODULI:
            sinks.write_day_once(spark, lambda m=m: out.where(F.col("sample_rate") == m),
                                 f"{output.rstrip('/')}/rate={m}", day)
        dropped = events.where(~ad.valid_adv_id("adv_id")).agg(F.count(F.lit(1)).alias("dropped_invalid_ids"))
        sinks.write_partition(dropped, f"{output.rstrip('/')}/report", "cd", day, fmt="json")
    return out


def targeting_index_build(spark: SparkSession, root: str, sample_rate: int = 4, run_date: str | None = None,
                          output: str | None = None) -> DataFrame:
    """Postings (attribute, value, row_id) over one compacted sample; the forward table beside it.

    The sample is checkpointed to the shared checkpoint folder before ids are assigned, so the
    postings and the forward table see the same rows and ids even if tasks are retried.
    """
    checkpoint_dir(spark)
    sample = ondemand_ad_sampling(spark, root, run_date).where(F.col("sample_rate") == sample_rate)
    stable = sample.withColumn("row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    postings, forward = ad.build_postings(stable)
    if output:
        sinks.write_table(forward, f"{output.rstrip('/')}/forward")
        sinks.write_table(ad.posting_bitmaps(postings), f"{output.rstrip('/')}/postings", partition_by=["attribute"], compression="zstd")
    return postings


def pincode_prefix_weights(spark: SparkSession, root: str, min_len: int = 3, max_len: int = 9) -> DataFrame:
    """Opportunity weight of every leading postal-code prefix, ranked within its length."""
    ev = read_table(spark, root, "ad_events").where(F.col("pincode").isNotNull()).select(F.trim("pincode").alias("p"))
    per_code = ev.groupBy("p").agg(F.count(F.lit(1)).alias("w"))
    prefixes = per_code.where(F.length("p") >= min_len).select(
        F.explode(F.transform(F.sequence(F.lit(min_len), F.least(F.lit(max_len), F.length("p"))),
                              lambda n: F.substring(F.col("p"), 1, n))).alias("prefix"), "w")
    agg = prefixes.groupBy("prefix").agg(F.sum("w").alias("weight")).withColumn("length", F.length("prefix"))
    w = Window.partitionBy("length").orderBy(F.desc("weight"), F.asc("prefix"))
    return agg.select("prefix", F.col("length").cast("int"), F.col("weight").cast("bigint"),
                      F.row_number().over(w).cast("int").alias("rank"))
