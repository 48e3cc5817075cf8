"""Audience measures from the daily watch rollup and subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_paid, norm
from ..functions.times import local_date_of_ts
from .catalogue import with_match_day


def capped_watch_time(col: str = "watch_time"):
    """Watch time with rollup values of a day or more counted as 0."""
    return F.when(F.col(col) >= 86400, F.lit(0.0)).otherwise(F.col(col))


def daily_active_users(watch: DataFrame) -> DataFrame:
    """Per day: distinct accounts, paid accounts and free as the difference (null status is free).

    Null accounts count for nothing, but a day that has no others still gets its row.
    """
    return (watch.groupBy("cd").agg(
                F.countDistinct("dw_p_id").alias("vv"),
                F.countDistinct(F.when(is_paid("subscription_status"), F.col("dw_p_id"))).alias("sub_vv"))
            .select(F.to_date("cd").alias("ds"), "vv", "sub_vv", (F.col("vv") - F.col("sub_vv")).alias("free_vv")))


def content_audience(watch: DataFrame) -> DataFrame:
    """Viewers and watch time per viewer per content, day and subscription tier."""
    tier = F.when(is_paid("subscription_status"), F.lit("paid")).otherwise(F.lit("free"))
    return (watch.withColumn("tier", tier)
            .groupBy("content_id", "cd", "tier").agg(
                F.countDistinct("dw_p_id").alias("viewers"),
                F.sum(capped_watch_time()).alias("watch_time"))
            .withColumn("watch_time_per_viewer", F.try_divide(F.col("watch_time"), F.col("viewers"))))


def tournament_avg_dau(dau: DataFrame, matches: DataFrame) -> DataFrame:
    """Mean free and paid actives over each tournament's distinct match dates present in the series."""
    dates = with_match_day(matches).select("tournament_id", F.col("day").alias("ds")).distinct()
    return dates.join(dau, "ds").groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("days"), F.avg("free_vv").alias("avg_free"), F.avg("sub_vv").alias("avg_paid"))


def audience_funnel(watch: DataFrame, matches: DataFrame, base_days: int = 30) -> DataFrame:
    """Per live match: recent base, day actives net of other-match-only accounts, and viewers."""
    m = with_match_day(matches).select("content_id", "day").dropDuplicates(["content_id"])
    live_ids = m.select("content_id").distinct().withColumn("_live", F.lit(True))
    acc = (watch.where(F.col("dw_p_id").isNotNull())
           .select("dw_p_id", "content_id", F.to_date("cd").alias("d"))
           .join(live_ids, "content_id", "left"))
    days = m.select("day").distinct()
    # Base: accounts active in the window ending on each match day. One row per (day, account).
    # Each match day is expanded to the dates of its window (a small table), so the base is an
    # equi join on the activity date rather than a range comparison against every match day.
    windows = days.select("day", F.explode(F.sequence(F.date_sub(F.col("day"), base_days - 1), F.col("day"))).alias("d"))
    base = (acc.select("dw_p_id", "d").distinct().join(windows, "d")
            .groupBy("day").agg(F.countDistinct("dw_p_id").alias("base")))
    # Per account and day: which live contents it watched and whether it watched anything else.
    per_day = (acc.join(days, F.col("d") == F.col("day"))
               .groupBy("day", "dw_p_id").agg(
                   F.collect_set(F.when(F.col("_live"), F.col("content_id"))).alias("live_set"),
                   F.max(F.when(F.col("_live").isNull(), F.lit(1)).otherwise(F.lit(0))).alias("other")))
    day_active = per_day.groupBy("day").agg(F.count(F.lit(1)).alias("day_active"))
    # Accounts excluded for a match: all rows on the day are live matches, none of them this one.
    only_live = per_day.where(F.col("other") == 0)
    excluded = (m.join(only_live, "day")
                .where(~F.array_contains("live_set", F.col("content_id")))
                .groupBy("content_id").agg(F.count(F.lit(1)).alias("excluded")))
    mm = m.select(F.col("content_id").alias("_cid"), F.col("day").alias("_day"))
    viewers = (acc.join(mm, (F.col("content_id") == F.col("_cid")) & (F.col("d") == F.col("_day")))
               .groupBy("content_id").agg(F.countDistinct("dw_p_id").alias("viewers")))
    out = (m.join(base, "day", "left").join(day_active, "day", "left")
           .join(excluded, "content_id", "left").join(viewers, "content_id", "left"))
    active = F.coalesce("day_active", F.lit(0)) - F.coalesce("excluded", F.lit(0))
    return out.select(
        "content_id", "day", F.coalesce("base", F.lit(0)).cast("bigint").alias("base"),
        active.cast("bigint").alias("active"), F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
    ).withColumn("active_rate", F.try_divide(F.col("active").cast("double"), F.col("base")))\
     .withColumn("view_rate", F.try_divide(F.col("viewers").cast("double"), F.col("active")))


def genre_share_of_day(watch: DataFrame) -> DataFrame:
    """Each genre's share of a day's watch time."""
    g = F.coalesce(F.when(norm("cms_genre") != "", norm("cms_genre")), F.lit("unknown"))
    per = watch.groupBy("cd", g.alias("genre")).agg(F.sum(capped_watch_time()).alias("watch_time"))
    total = F.sum("watch_time").over(Window.partitionBy("cd"))
    return per.withColumn("share", F.try_divide(F.col("watch_time"), F.when(total != 0, total)))


def _coverage(spans: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct ids covering each date per plan, from (hid, plan, s, e) date spans.

    Overlapping spans of an id are merged first (a window per id and plan, which holds only that
    id's few spans), then each merged span adds +1 on its first date and -1 after its last. The
    per-date sums form a calendar-sized table whose running sum gives the count on every date;
    work grows with the number of spans, not with spans times days.
    """
    w = Window.partitionBy("hid", "plan").orderBy("s", "e")
    prev_max = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    merged = (spans.withColumn("_new", F.when(prev_max.isNull() | (F.col("s") > prev_max), 1).otherwise(0))
              .withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("hid", "plan", "_grp").agg(F.min("s").alias("s"), F.max("e").alias("e")))
    deltas = (merged.select("plan", F.col("s").alias("ds"), F.lit(1).alias("d"))
              .unionByName(merged.select("plan", F.date_add("e", 1).alias("ds"), F.lit(-1).alias("d")))
              .groupBy("plan", "ds").agg(F.sum("d").alias("d")))
    grid = deltas.select("plan").distinct().select(
        "plan", F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("ds"))
    running = (grid.join(deltas, ["plan", "ds"], "left")
               .withColumn("subscribers", F.sum(F.coalesce("d", F.lit(0))).over(
                   Window.partitionBy("plan").orderBy("ds").rowsBetween(Window.unboundedPreceding, 0))))
    before = (deltas.where(F.col("ds") < F.to_date(F.lit(first))).groupBy("plan").agg(F.sum("d").alias("_carry")))
    return (running.join(before, "plan", "left")
            .select("ds", "plan", (F.col("subscribers") + F.coalesce("_carry", F.lit(0))).cast("bigint").alias("subscribers"))
            .where(F.col("subscribers") > 0))


def _plan_spans(subs: DataFrame, last: str) -> DataFrame:
    """The dates each account's subscriptions cover, once under their plan and once under 'all'."""
    plan = F.coalesce(norm("plan"), F.lit("unknown"))
    end = F.coalesce(F.to_date(F.col("sub_end_time")), F.to_date(F.lit(last)))
    spans = (subs.where(F.col("hid").isNotNull())
             .where(F.col("sub_end_time").isNull() | (F.col("sub_end_time") >= F.col("sub_start_time")))
             .select("hid", plan.alias("plan"), F.to_date(F.col("sub_start_time")).alias("s"), end.alias("e"))
             .where(F.col("s") <= F.col("e")))
    return spans.unionByName(spans.withColumn("plan", F.lit("all")))


def active_subscriptions(subs: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct accounts whose subscription covers each date from first to last, per plan and 'all'."""
    return _coverage(_plan_spans(subs, last), first, last)


def cumulative_subscribers(subs: DataFrame) -> DataFrame:
    """Accounts by the local date of their first subscription, and how many there were up to it. Dates without a new one have no row."""
    first = subs.where("hid IS NOT NULL").groupBy("hid").agg(F.min("sub_start_time").alias("first"))
    daily = first.groupBy(local_date_of_ts(F.col("first")).alias("ds")).agg(F.count("*").alias("new_accounts"))
    # One row for each calendar date by now.
    return daily.withColumn("accounts", F.sum("new_accounts").over(Window.orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)))


def active_subscribers(subs: DataFrame, watch: DataFrame, first: str, last: str) -> DataFrame:
    """Subscribers per viewing date and plan, and how many of them watched something that day."""
    seen = watch.select(F.col("dw_p_id").alias("hid"), F.to_date("cd").alias("ds")).distinct()
    active = (seen.join(_plan_spans(subs, last), "hid").where(F.col("ds").between(F.col("s"), F.col("e")))
              .groupBy("ds", "plan").agg(F.count_distinct("hid").alias("active")))
    return (active_subscriptions(subs, first, last).join(seen.select("ds").distinct(), "ds", "left_semi")
            .join(active, ["ds", "plan"], "left")
            .select("ds", "plan", "subscribers", F.coalesce("active", F.lit(0)).alias("active"))
            .withColumn("active_share", F.col("active") / F.col("subscribers")))


def event_uplift(actives: DataFrame, events: DataFrame, before_days: int = 30) -> DataFrame:
    """Extra actives of every segment on each day of every event, as difference in differences.

    ``actives`` has a row per ``segment`` and ``ds``: ``actives``, and ``control``, a count that the events leave alone. ``events`` has ``event``,
    ``first`` and ``last``. What a segment had without the event is expected to follow its control, in the proportion of the two on
    the ``before_days`` days before the event that belong to no event. ``uplift`` is what it had beyond that; both are null where the
    days before have no control.
    """
    busy = events.select(F.explode(F.sequence("first", "last")).alias("ds")).distinct()
    calm = actives.join(busy, "ds", "left_anti")
    spans = events.select("event", "first", "last", F.explode(F.sequence(F.date_sub("first", before_days), F.date_sub("first", 1))).alias("ds"))
    before = spans.join(calm, "ds").groupBy("event", "segment").agg(F.try_divide(F.sum("actives"), F.sum("control")).alias("ratio"))
    during = events.select("event", F.explode(F.sequence("first", "last")).alias("ds")).join(actives, "ds")
    rows = during.join(before, ["event", "segment"], "left").withColumn("expected", F.col("ratio") * F.col("control"))
    return rows.select("event", "segment", "ds", "actives", "expected", (F.col("actives") - F.col("expected")).alias("uplift"))
