"""Interval overlap join of watch intervals with ad breaks.

Spark has no interval join, and an equi join on content alone would compare every view of a
popular match with every break of it inside one task. Both sides are cut into fixed time bins
and joined on the equality keys plus the bin, so a hot match spreads over as many tasks as it has
bins. A pair meets in every bin both intervals cover; it is kept only in the bin that holds the
later of the two starts, which is inside both intervals whenever they overlap, so each pair is
produced exactly once without a distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BIN_SECONDS = 600


def _bin(x, width):
    return F.floor(x / width).cast("bigint")


def overlap_join(views: DataFrame, breaks: DataFrame, keys=("content_id", "language", "country"),
                 platform_wildcard: str | None = "na", bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Pairs of a view ``[start_s, end_s)`` and a break ``[break_start, break_end)`` that overlap.

    Pairs must agree on ``keys``; with ``platform_wildcard`` set, the view platform must equal the
    break platform or the break platform must be the wildcard. ``ad_time`` is the overlap in
    seconds and is always positive. Views keep their own columns; breaks contribute
    ``playout_id``, ``break_id``, ``break_start``, ``break_end`` and ``break_platform``.
    """
    keys = list(keys)
    w = bin_seconds
    good_breaks = breaks.where(F.col("break_start").isNotNull() & F.col("break_end").isNotNull()
                               & (F.col("break_end") > F.col("break_start")))
    # Bins a view needs are clipped to the span of breaks under its key, so a view with an
    # implausibly long watch time cannot fan out into bins no break occupies. The span table has
    # one small row per key; the inner join also drops views of content without breaks early.
    spans = good_breaks.groupBy(*keys).agg(_bin(F.min("break_start"), w).alias("_lo"),
                                           _bin(F.max("break_end"), w).alias("_hi"))
    v = (views.where(F.col("start_s").isNotNull() & F.col("end_s").isNotNull() & (F.col("end_s") > F.col("start_s")))
         .join(spans, keys, "inner")
         .withColumn("_first", F.greatest(_bin(F.col("start_s"), w), F.col("_lo")))
         .withColumn("_last", F.least(_bin(F.col("end_s"), w), F.col("_hi")))
         .where(F.col("_first") <= F.col("_last"))
         .withColumn("_bin", F.explode(F.sequence("_first", "_last")))
         .drop("_lo", "_hi", "_first", "_last"))
    b = (good_breaks
         .select(*[F.col(k).alias(f"_b_{k}") for k in keys], "playout_id", "break_id", "break_start", "break_end",
                 F.col("platform").alias("break_platform"))
         .withColumn("_bbin", F.explode(F.sequence(_bin(F.col("break_start"), w), _bin(F.col("break_end"), w)))))
    cond = [F.col(k) == F.col(f"_b_{k}") for k in keys] + [F.col("_bin") == F.col("_bbin")]
    if platform_wildcard is not None:
        cond.append((F.col("platform") == F.col("break_platform")) | (F.col("break_platform") == platform_wildcard))
    later_start = F.greatest(F.col("start_s"), F.col("break_start").cast("double"))
    joined = (v.join(b, cond, "inner")
              .withColumn("ad_time", F.least(F.col("end_s").cast("double"), F.col("break_end").cast("double"))
                          - later_start)
              .where((F.col("ad_time") > 0) & (F.col("_bin") == F.floor(later_start / bin_seconds))))
    return joined.drop("_bin", "_bbin", *[f"_b_{k}" for k in keys])


def watch_break_overlap(views: DataFrame, breaks: DataFrame) -> DataFrame:
    """Every overlapping (view, break) pair with its overlapping seconds."""
    return overlap_join(views, breaks).select(
        "dw_d_id", "content_id", "playout_id", "language", "platform", "start_s", "end_s",
        "break_start", "break_end", "ad_time")
