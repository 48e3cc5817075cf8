"""Daily measurement jobs over the viewing, break-log and ad-event tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import breaks as brk
from ..operators import cohorts, watch
from ..operators.overlap import watch_break_overlap as overlap_pairs
from ..operators.targeting_config import device_price_values
from ..session import materialize
from ..sources import sinks
from ..sources.logfiles import parse_break_log_lines
from ..sources.tables import read_table
from .params import busiest_day


def _device_values(spark, root):
    return device_price_values(read_table(spark, root, "targeting_config"))


def cohort_inventory_daily(spark: SparkSession, root: str, run_date: str | None = None,
                           output: str | None = None) -> DataFrame:
    """Mid-roll ad seconds and distinct devices per content, playout and cohort for one day.

    Reads the day's watch events (25% account sample), all typed breaks and the day's ad events
    (fallback cohorts). With ``output`` the day is written as partition ``cd=<day>`` unless that
    partition is already complete, so reruns and restarts change nothing.
    """
    day = run_date or busiest_day(spark, root)
    if output:
        # A finished day is recognised before any of its inputs is read.
        sinks.write_day_once(spark, lambda: _cohort_facts(spark, root, day, day).drop("cd"), output, day)
        return spark.read.parquet(sinks.partition_path(output, "cd", day))
    return _cohort_facts(spark, root, day, day).drop("cd")


def _cohort_facts(spark, root, first=None, last=None):
    def within(table):
        rows = read_table(spark, root, table)
        rows = rows.where(F.col("cd") >= first) if first else rows
        return rows.where(F.col("cd") <= last) if last else rows
    return cohorts.cohort_inventory(within("watch_events"), read_table(spark, root, "break_log"), within("ad_events"),
                                    _device_values(spark, root))


def cohort_inventory_backfill(spark: SparkSession, root: str, first: str | None = None, last: str | None = None,
                              output: str | None = None) -> DataFrame:
    """Cohort facts for every date in a range that has watch events, written one partition per day.

    Completed days are skipped, so a stopped run resumes where it left off and a rerun is a
    no-op. Without ``output`` the facts of all days are returned as one lazy union (cd included).
    """
    if not output:
        return _cohort_facts(spark, root, first, last)  # the day is just another grouping key
    days_df = read_table(spark, root, "watch_events").select("cd").distinct()
    if first:
        days_df = days_df.where(F.col("cd") >= first)
    if last:
        days_df = days_df.where(F.col("cd") <= last)
    days = sorted(r["cd"] for r in days_df.collect())
    for day in days:
        cohort_inventory_daily(spark, root, day, output)
    if not days:
        return spark.createDataFrame([], "cd string")
    return sinks.read_partitions(spark, output).where(F.col("cd").isin(days))


def break_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed breaks read from the raw lines of the broadcast logs, with the file each came from.

    A file without a usable header has a row of its own that says what is wrong in ``problem``, so no log is lost in silence.
    """
    rows, report = parse_break_log_lines(read_table(spark, root, "break_log_lines"))
    return brk.normalize_breaks(rows, keep=("source_file",)).unionByName(report, allowMissingColumns=True)


def watch_event_cleaning(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Clean watch intervals for every heartbeat; invalid rows optionally written to a quarantine table."""
    cleaned = watch.watch_event_cleaning(read_table(spark, root, "watch_events"))
    if quarantine:
        sinks.write_table(cleaned.where(~F.col("valid")), quarantine)
    return cleaned


def break_log_normalize(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed UTC break intervals; rows whose times do not parse optionally written to quarantine."""
    good, bad = brk.normalize_breaks_with_quarantine(read_table(spark, root, "break_log"))
    if quarantine:
        sinks.write_table(bad, quarantine)
    return good.drop("stream_type")


def break_overlap_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return brk.break_overlap_cleanup(read_table(spark, root, "break_log"))


def break_log_audit(spark: SparkSession, root: str) -> DataFrame:
    return brk.audit_break_log(read_table(spark, root, "break_log"))


def break_statistics(spark: SparkSession, root: str) -> DataFrame:
    return brk.break_statistics(read_table(spark, root, "break_log"))


def log_file_metadata(spark: SparkSession, root: str) -> DataFrame:
    return brk.log_file_metadata(read_table(spark, root, "break_log"))


def watch_break_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every overlapping view and break pair over the whole viewing table."""
    v = watch.views(read_table(spark, root, "watch_events"))
    return overlap_pairs(v, materialize(brk.normalize_breaks(read_table(spark, root, "break_log"))))


def parse_cohort_tags(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.parse_cohort_tags(read_table(spark, root, "watch_events"), _device_values(spark, root))


def sample_accounts_by_suffix(spark: SparkSession, root: str) -> DataFrame:
    return watch.sample_accounts_by_suffix(read_table(spark, root, "watch_events"))


def content_availability(spark: SparkSession, root: str) -> DataFrame:
    return watch.content_availability(read_table(spark, root, "watch_events"))


def geo_repair(spark: SparkSession, root: str) -> DataFrame:
    return watch.geo_repair(read_table(spark, root, "watch_events"))


def cohort_watch_time(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_watch_time(read_table(spark, root, "watch_events"),
                                     read_table(spark, root, "match_catalogue"), _device_values(spark, root))


def _sample_pairs(spark, root, label_end: bool, cleaned_breaks: bool):
    """Overlap pairs of the 25% account sample, optionally ending views at receipt and cleaning breaks."""
    from ..functions.hashing import account_sample
    we = read_table(spark, root, "watch_events").where(account_sample("dw_p_id"))
    v = watch.views(we, end_col="label_end_s" if label_end else "end_s")
    log = read_table(spark, root, "break_log")
    b = brk.break_overlap_cleanup(log) if cleaned_breaks else brk.normalize_breaks(log)
    return overlap_pairs(v, materialize(b))


def content_midroll_inventory(spark: SparkSession, root: str, scale: float = 4.0) -> DataFrame:
    """Mid-roll inventory in 10-second slots and reach per live content and per tournament."""
    from ..operators.catalogue import live_matches
    from ..operators.measures import content_inventory
    pairs = _sample_pairs(spark, root, label_end=True, cleaned_breaks=True)
    return content_inventory(pairs, live_matches(read_table(spark, root, "match_catalogue")), scale)


def match_label_update(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Measured labels per finished live match; with ``target`` only matches not yet there are appended."""
    from ..operators.catalogue import live_matches
    from ..operators.measures import match_labels
    labels = match_labels(read_table(spark, root, "daily_watch"), _sample_pairs(spark, root, False, False),
                          read_table(spark, root, "ad_events"), live_matches(read_table(spark, root, "match_catalogue")))
    if target:
        sinks.incremental_append(spark, labels, target, "content_id")
        return spark.read.parquet(target)
    return labels


def concurrency_break_inventory(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.measures import concurrency_inventory
    return concurrency_inventory(brk.break_overlap_cleanup(read_table(spark, root, "break_log")),
                                 read_table(spark, root, "concurrency"))


def segment_source_coverage(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.measures import source_coverage
    return source_coverage(read_table(spark, root, "watch_events"), read_table(spark, root, "ad_events"))


def reach_overcount_ratio(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.catalogue import live_matches
    from ..operators.measures import reach_overcount
    return reach_overcount(read_table(spark, root, "watch_events"),
                           live_matches(read_table(spark, root, "match_catalogue")), _device_values(spark, root))


def language_canonicalization(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.measures import canonical_languages
    return canonical_languages(read_table(spark, root, "watch_events"))


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.measures import gender_agreement
    return gender_agreement(read_table(spark, root, "watch_events"), read_table(spark, root, "ad_events"),
                            _device_values(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.measures import profile_columns
    tables = {"watch_events": read_table(spark, root, "watch_events"), "daily_watch": read_table(spark, root, "daily_watch")}
    return profile_columns(tables, [("watch_events", "watch_time"), ("daily_watch", "watch_time")],
                           [("watch_events", "platform"), ("watch_events", "language")])


def approx_cohort_reach(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per content and cohort key (HyperLogLog sketches, relative error ``rsd``).

    A sketch grows with its devices, so the many small cohorts take little memory.
    """
    valid = watch.clean_watch_events(read_table(spark, root, "watch_events")).where("valid")
    keyed = cohorts.with_cohort(valid, _device_values(spark, root)).select("content_id", "cohort", F.xxhash64("dw_d_id").alias("device"))
    registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    return keyed.groupBy("content_id", "cohort").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("device", registers)), F.lit(1)).cast("bigint").alias("reach"))


def approx_watch_time_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of watch time per content, with exact counts."""
    we = read_table(spark, root, "watch_events").where(F.col("watch_time").isNotNull())
    q = F.percentile_approx("watch_time", [0.5, 0.9, 0.99], accuracy)
    return we.groupBy("content_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "content_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def serving_tag_volatility(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.measures import tag_volatility
    return tag_volatility(read_table(spark, root, "watch_events"), _device_values(spark, root))


def cohort_tag_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which audience tags devices gain and lose between viewing days."""
    from ..operators.measures import tag_changes
    return tag_changes(read_table(spark, root, "watch_events"), _device_values(spark, root))


def inventory_attribute_shares(spark: SparkSession, root: str) -> DataFrame:
    """Shares of each live match's ad viewing time over the values of every attribute in its serving tags."""
    from ..operators.measures import attribute_shares
    return attribute_shares(concurrency_cohort_ad_time(spark, root))


def break_log_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Live audiences with the number of logged breaks that serve them; those with none would be measured as without inventory."""
    from ..operators.catalogue import live_matches
    from ..operators.measures import break_gaps
    return break_gaps(read_table(spark, root, "watch_events"), brk.normalize_breaks(read_table(spark, root, "break_log")),
                      live_matches(read_table(spark, root, "match_catalogue")))


def concurrency_cohort_ad_time(spark: SparkSession, root: str) -> DataFrame:
    """Ad viewing time per live match and serving tag, from the users counted in each minute of a break."""
    from ..operators.catalogue import live_matches
    from ..operators.measures import concurrency_ad_time
    return concurrency_ad_time(read_table(spark, root, "concurrency"), brk.normalize_breaks(read_table(spark, root, "break_log")),
                               live_matches(read_table(spark, root, "match_catalogue")))
