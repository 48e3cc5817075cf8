"""Broadcast ad-break logs: typed intervals, re-sent break removal, audits and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import norm
from ..functions.times import duration_seconds, local_epoch, parse_clock_seconds, parse_log_date, ROLLOVER_HOUR


def _typed_breaks(log: DataFrame) -> DataFrame:
    return (log
            .withColumn("break_start", local_epoch("start_date", "start_time"))
            .withColumn("break_end", local_epoch("end_date", "end_time"))
            .withColumn("duration", duration_seconds("actual_time")))


def normalize_breaks_with_quarantine(log: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed UTC breaks, one row per platform, and the raw rows without parsable times or a platform.

    Columns named in ``keep`` stay with their breaks.
    """
    typed = _typed_breaks(log)
    parsed = F.col("break_start").isNotNull() & F.col("break_end").isNotNull() & F.col("platform").isNotNull()
    bad = typed.where(~parsed).select(*log.columns)
    good = typed.where(parsed)
    overlay = (F.coalesce(F.lower(F.col("stream_type")).contains("overlay"), F.lit(False))
               | F.coalesce(F.lower(F.col("creative_path")).contains("overlay"), F.lit(False)))
    out = good.select(
        "content_id",
        norm("playout_id").alias("playout_id"),
        norm("language").alias("language"),
        norm("tenant").alias("country"),
        F.explode(F.split(F.col("platform"), r"\|", -1)).alias("platform"),
        "break_id", "break_start", "break_end", "duration",
        (F.coalesce((F.col("duration") > 0) & (F.col("duration") < 3600), F.lit(False)) & ~overlay).alias("for_labels"),
        "stream_type", *keep,
    ).withColumn("platform", norm("platform"))
    return out, bad


def normalize_breaks(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed UTC break intervals, one row per playout, platform and break (unparsable rows dropped)."""
    good, _ = normalize_breaks_with_quarantine(log, keep)
    return good.drop("stream_type")


def drop_overlapping_breaks(breaks: DataFrame,
                            keys=("content_id", "playout_id", "language", "country", "platform"),
                            mode: str = "drop") -> DataFrame:
    """Drop re-sent breaks: keep the first and every break starting at or after its predecessor's end.

    The predecessor is the row immediately before in (start, end, break_id) order within the
    playout key, whether or not that row was kept. With ``mode="merge"`` overlapping breaks are
    merged into one interval instead (first break id kept).
    """
    w = Window.partitionBy(*keys).orderBy("break_start", "break_end", "break_id")
    if mode == "merge":
        prev_max = F.max("break_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
        grp = F.sum(F.when(prev_max.isNull() | (F.col("break_start") >= prev_max), 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, 0))
        return (breaks.withColumn("_g", grp).groupBy(*keys, "_g").agg(
            F.min_by("break_id", F.struct("break_start", "break_end", "break_id")).alias("break_id"),
            F.min("break_start").alias("break_start"), F.max("break_end").alias("break_end")).drop("_g"))
    prev_end = F.lag("break_end").over(w)
    return breaks.withColumn("_prev_end", prev_end).where(
        F.col("_prev_end").isNull() | (F.col("break_start") >= F.col("_prev_end"))).drop("_prev_end")


def break_overlap_cleanup(log: DataFrame) -> DataFrame:
    """Label-quality breaks with re-sent overlapping breaks removed."""
    breaks = normalize_breaks(log).where("for_labels")
    return drop_overlapping_breaks(breaks).select(
        "content_id", "playout_id", "language", "country", "platform", "break_id", "break_start", "break_end")


def audit_break_log(log: DataFrame) -> DataFrame:
    """Per log day: rows, unparsable times, early-morning rows, wildcard-platform share, duration range."""
    start_secs = parse_clock_seconds("start_time")
    end_secs = parse_clock_seconds("end_time")
    dur = duration_seconds("actual_time")
    return (log.select(
        parse_log_date("start_date").alias("day"),
        (start_secs.isNull() | end_secs.isNull()).alias("bad"),
        (start_secs.isNotNull() & end_secs.isNotNull() & (start_secs < ROLLOVER_HOUR * 3600)).alias("early"),
        F.coalesce(norm("platform") == "na", F.lit(False)).alias("wild"),
        dur.alias("dur"))
        .groupBy("day").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("bad").alias("bad_time"),
            F.count_if("early").alias("early"),
            (F.count_if("wild") / F.count(F.lit(1))).alias("wildcard_share"),
            F.min("dur").alias("min_duration"),
            F.max("dur").alias("max_duration")))


def break_statistics(log: DataFrame) -> DataFrame:
    """Per content: break count and mean length of its fullest playout, first break and span."""
    breaks = (normalize_breaks_with_quarantine(log)[0]
              .where(F.upper(F.trim("stream_type")) == "SSAI")
              .groupBy("content_id", "playout_id", "break_id")
              .agg(F.min("break_start").alias("break_start"), F.min("break_end").alias("break_end")))
    per_playout = breaks.groupBy("content_id", "playout_id").agg(
        F.count(F.lit(1)).alias("breaks"),
        F.avg(F.col("break_end") - F.col("break_start")).alias("mean_length"))
    fullest = per_playout.groupBy("content_id").agg(
        F.min_by(F.struct("playout_id", "breaks", "mean_length"),
                 F.struct(-F.col("breaks"), -F.col("mean_length"), F.col("playout_id")))
        .alias("best"))
    span = breaks.groupBy("content_id").agg(
        F.min("break_start").alias("first_break"),
        (F.max("break_end") - F.min("break_start")).alias("span"))
    return fullest.join(span, "content_id").select(
        "content_id", "best.playout_id", "best.breaks", "best.mean_length", "first_break", "span")


def log_file_metadata(log: DataFrame) -> DataFrame:
    """Date, teams, language, platform and country from each log file name; creative kind from its path."""
    pairs = log.select("source_file", "creative_path").distinct()
    f = F.split(F.regexp_replace("source_file", r"\.csv$", ""), "_", -1)

    def field(i):
        return F.try_element_at(f, F.lit(i))

    is_vs = field(3) == "vs"
    return pairs.select(
        "source_file", "creative_path",
        F.try_to_date(field(1), "yyyyMMdd").alias("log_date"),
        F.when(is_vs, F.regexp_replace(field(2), "-", " ")).alias("team_a"),
        F.when(is_vs, F.regexp_replace(field(4), "-", " ")).alias("team_b"),
        field(5).alias("language"), field(6).alias("platform"), field(7).alias("country"),
        F.when(F.coalesce(F.lower("creative_path").contains("overlay"), F.lit(False)), F.lit("overlay"))
         .otherwise(F.lit("spot")).alias("creative_kind"))
