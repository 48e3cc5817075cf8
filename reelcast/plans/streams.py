"""Final results of the streaming jobs, computed exactly from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.breaks import break_overlap_cleanup
from ..operators.catalogue import live_matches
from ..session import materialize
from ..sources.tables import read_table
from ..streaming import watch as ws


def streaming_content_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Live ad seconds and reach per content and day, late heartbeats (2-hour bound) excluded."""
    breaks = materialize(break_overlap_cleanup(read_table(spark, root, "break_log")))
    return ws.content_inventory_final(read_table(spark, root, "watch_events"), breaks)


def streaming_concurrency(spark: SparkSession, root: str) -> DataFrame:
    live = live_matches(read_table(spark, root, "match_catalogue")).select("content_id").distinct()
    return ws.concurrency_final(read_table(spark, root, "watch_events"), live)


def streaming_ad_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return ws.ad_opportunities_final(ws.ad_opportunity_rows(read_table(spark, root, "ad_events")))
