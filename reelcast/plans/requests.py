"""Request jobs: snapshot upsert, team correction, content resolution, calendars, custom cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import requests as req
from ..operators.catalogue import live_matches, with_match_day
from ..operators.fuzzy import fuzzy_correct
from ..operators.audience import capped_watch_time
from ..functions.times import local_date_of_ts
from ..sources import sinks
from ..sources.tables import read_table
from .params import busiest_day, next_day


def latest_fetch_day(spark: SparkSession, root: str) -> str:
    """The UTC date of the newest fetched snapshot: the natural run date for request jobs."""
    d = read_table(spark, root, "forecast_requests").agg(F.max(F.to_date("fetched_at"))).first()[0]
    return d.isoformat() if d else "1970-01-01"


def requested_matches(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """Every match of the requests fetched up to the run date, from its newest snapshot."""
    snaps, _ = req.parse_snapshots(read_table(spark, root, "forecast_requests"), next_day(run_date))
    return req.newest_per_match(req.flatten_requests(snaps, run_date))


def request_snapshot_upsert(spark: SparkSession, root: str, run_date: str | None = None,
                            target: str | None = None, invalid_report: str | None = None) -> DataFrame:
    """One row per tournament match from the newest snapshot fetched up to the run date.

    With ``target`` the fetch is merged into the stored request table (newest version wins,
    matches missing from the new fetch stay) and the table is rewritten.
    """
    day = run_date or latest_fetch_day(spark, root)
    snaps, bad = req.parse_snapshots(read_table(spark, root, "forecast_requests"), next_day(day))
    fresh = req.newest_per_match(req.flatten_requests(snaps, day)).select(*req.UPSERT_COLUMNS)
    if invalid_report:
        sinks.write_table(bad, invalid_report)
    if target:
        current = spark.read.parquet(target) if sinks.path_exists(spark, target) else None
        merged = req.upsert_requests(current, fresh, day).select(*req.UPSERT_COLUMNS).checkpoint(eager=True)
        sinks.write_table(merged, target)
        return spark.read.parquet(target)
    return fresh


def _team_vocabulary(spark, root):
    mh = read_table(spark, root, "match_history")
    return (mh.select(F.explode("teams").alias("t")).select(F.lower(F.trim("t")).alias("value"))
            .where((F.col("value") != "<unk>") & F.col("value").isNotNull()).distinct())


def _request_team_names(upserted):
    return upserted.select(F.explode(F.array("team1", "team2")).alias("name")).where(F.col("name").isNotNull())


def fuzzy_team_correction(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    day = run_date or latest_fetch_day(spark, root)
    return fuzzy_correct(_request_team_names(requested_matches(spark, root, day)), _team_vocabulary(spark, root))


def corrected_requests(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    up = requested_matches(spark, root, run_date)
    fix = fuzzy_correct(_request_team_names(up), _team_vocabulary(spark, root)).select("name", "corrected")
    f1 = fix.select(F.col("name").alias("team1"), F.col("corrected").alias("_c1"))
    f2 = fix.select(F.col("name").alias("team2"), F.col("corrected").alias("_c2"))
    return (up.join(f1, "team1", "left").join(f2, "team2", "left")
            .withColumn("team1", F.coalesce("_c1", "team1")).withColumn("team2", F.coalesce("_c2", "team2"))
            .drop("_c1", "_c2"))


def request_content_resolution(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Catalogue content id of each requested match by local date and both team names, else a placeholder."""
    day = run_date or latest_fetch_day(spark, root)
    rq = corrected_requests(spark, root, day).select("tournament_id", "match_id", "match_date", "team1", "team2")
    cat = with_match_day(live_matches(read_table(spark, root, "match_catalogue"))).select(
        F.col("content_id").alias("cid"), F.col("day").alias("match_date"), F.lower("title").alias("lt"))
    cand = (rq.join(cat, "match_date")
            .where(F.col("lt").contains(F.concat("team1", F.lit(" vs "), "team2"))
                   | F.col("lt").contains(F.concat("team2", F.lit(" vs "), "team1")))
            .groupBy("tournament_id", "match_id").agg(F.min("cid").alias("cid")))
    out = rq.join(cand, ["tournament_id", "match_id"], "left")
    placeholder = F.concat(F.date_format("match_date", "yyyy-MM-dd"), F.lit("#-#"), F.col("match_id").cast("string"))
    return out.select("tournament_id", "match_id", F.coalesce("cid", placeholder).alias("content_id"),
                      F.col("cid").isNotNull().alias("matched"))


def event_calendar(spark: SparkSession, root: str, run_date: str | None = None, home_team: str = "arvandia") -> DataFrame:
    """Event days for series forecasts: a label per match day, home-team days and tournament ranges."""
    day = run_date or latest_fetch_day(spark, root)
    snaps, _ = req.parse_snapshots(read_table(spark, root, "forecast_requests"), next_day(day))
    m = (req.newest_per_match(req.flatten_requests(snaps, day))
         .where(~F.coalesce(F.lower("match_type").contains("abandon"), F.lit(False))))
    per_day = m.groupBy(F.col("match_date").alias("ds")).agg(
        F.max(F.lower("season_name")).alias("holiday"),
        F.max((F.col("team1") == home_team) | (F.col("team2") == home_team)).alias("_home"))
    base = per_day.select("ds", "holiday", F.lit(0).alias("lower_window"), F.lit(0).alias("upper_window"))
    home = per_day.where("_home").select("ds", F.concat("holiday", F.lit("_home")).alias("holiday"),
                                         F.lit(0).alias("lower_window"), F.lit(0).alias("upper_window"))
    ranges = m.groupBy("tournament_id").agg(
        F.max(F.lower("season_name")).alias("s"), F.min("match_date").alias("a"), F.max("match_date").alias("b"))
    rng = ranges.select(F.col("a").alias("ds"), F.concat("s", F.lit("_range")).alias("holiday"),
                        F.lit(0).alias("lower_window"), F.datediff("b", "a").alias("upper_window"))
    return base.unionByName(home).unionByName(rng).select(
        "ds", "holiday", F.col("lower_window").cast("int"), F.col("upper_window").cast("int"))


def custom_cohort_reach_daily(spark: SparkSession, root: str, run_date: str | None = None,
                              output: str | None = None) -> DataFrame:
    """Watch time and reach per custom-cohort combination over the five match days before the run date."""
    day = run_date or busiest_day(spark, root)
    snaps, _ = req.parse_snapshots(read_table(spark, root, "forecast_requests"), next_day(day))
    mapping = req.audience_mapping(snaps)
    seg = read_table(spark, root, "segment_membership").where(F.col("cd") <= day)
    dev = (seg.select("dw_d_id", "segment").distinct().join(mapping, "segment")
           .groupBy("dw_d_id").agg(F.array_join(F.transform(
               F.array_sort(F.collect_list(F.struct("segment", "code"))), lambda x: x.getField("code")), "|")
               .alias("segments")))
    mc = read_table(spark, root, "match_catalogue")
    days = (mc.where(F.col("contenttype") == "SPORT_LIVE")
            .select(local_date_of_ts(F.timestamp_seconds("startdate")).alias("d")).distinct()
            .where(F.col("d") < F.to_date(F.lit(day))).orderBy(F.desc("d")).limit(5)
            .select(F.date_format("d", "yyyy-MM-dd").alias("cd")))
    watch = read_table(spark, root, "daily_watch").join(days, "cd", "left_semi")
    # Rows without a device match nothing; they stay out of the join, where they would all meet under one key.
    known = watch.where(F.col("dw_d_id").isNotNull()).join(dev, "dw_d_id", "left")
    unknown = watch.where(F.col("dw_d_id").isNull()).withColumn("segments", F.lit(None).cast("string"))
    rows = known.unionByName(unknown).select(
        F.lower("cms_genre").contains("cricket").alias("is_cricket"), "segments",
        capped_watch_time().alias("wt"), "dw_d_id")
    agg = rows.groupBy("is_cricket", "segments").agg(
        F.sum("wt").alias("watch_time"), F.countDistinct("dw_d_id").alias("reach"))
    empty_default = spark.createDataFrame([(True, "", 1.0, 1)], "is_cricket boolean, segments string, watch_time double, reach bigint")
    has_mapping = mapping.limit(1).count() > 0
    out = agg if has_mapping else empty_default
    if output:
        sinks.write_day_once(spark, lambda: out, output, day)
    return out
