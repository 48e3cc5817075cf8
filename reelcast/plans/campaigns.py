"""Campaign jobs: availability per booked ad set, and contention for each day's inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import campaigns
from ..operators.adevents import SAMPLE_MODULI, flag_samples
from ..session import scratch_folder, shuffles_removed
from ..sources.sinks import write_table
from ..sources.tables import read_table


def campaign_availability(spark: SparkSession, root: str) -> DataFrame:
    """How many ad opportunities each booked ad set can expect in its flight, against its goal."""
    return campaigns.campaign_availability(read_table(spark, root, "ad_sets"), read_table(spark, root, "ad_events"))


def inventory_contention_daily(spark: SparkSession, root: str) -> DataFrame:
    """How much of each day's inventory no ad set can use, and how much several compete for."""
    return campaigns.inventory_contention(read_table(spark, root, "ad_sets"), read_table(spark, root, "ad_events"))


def targeting_demand(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, goals and impression-seconds of every combination of targeting rules, by year."""
    return campaigns.targeting_demand(read_table(spark, root, "ad_sets"), read_table(spark, root, "ad_set_delivery"))


def build_targeting_index(spark: SparkSession, root: str, output: str) -> None:
    """Write the index of the quarter sample of all ad events to ``output``: bitmaps of its rows' values, users and slots."""
    sample = flag_samples(read_table(spark, root, "ad_events")).where(f"in_{SAMPLE_MODULI[0]}")
    with shuffles_removed(spark):  # all sampled events, dealt out by user
        write_table(campaigns.sample_index(read_table(spark, root, "ad_sets"), sample), output, partition_by=["attribute"], compression="zstd")


def targeting_index_lookup(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """Users, breaks and slots that every ad set's rules reach, from the index at ``index``; without a path, one is built first."""
    if index is None:
        index = scratch_folder(spark)
        build_targeting_index(spark, root, index)
    return campaigns.targeting_lookup(read_table(spark, root, "ad_sets"), spark.read.parquet(index), SAMPLE_MODULI[0])
