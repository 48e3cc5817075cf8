"""Forecast jobs: rate models, rule and similarity forecasts, match inventory and series forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast as fc
from ..operators import models
from ..operators import series as ser
from ..operators.audience import daily_active_users
from ..sources.tables import read_table
from . import requests as reqjobs
from .features import upcoming_match_features

# Label pairs used by the inventory formulas: (free, paid) per quantity.
RATE_PAIRS = {"rate": ("frees_watching_match_rate", "subscribers_watching_match_rate"),
              "wt": ("watch_time_per_free_per_match", "watch_time_per_subscriber_per_match"),
              "sessions": ("preroll_free_sessions", "preroll_sub_sessions")}


def rate_model_scoring(spark: SparkSession, root: str, run_date: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Huber linear regressor per rate label, trained on the match table, scoring requested matches.

    With ``output`` one prediction file per label is written and the unseen feature values are
    reported beside them.
    """
    history = read_table(spark, root, "match_history")
    score = upcoming_match_features(spark, root, run_date)
    pred, _ = models.fit_rate_models(history, score)
    if output:
        from ..operators.features import unseen_values
        from ..sources import sinks
        sinks.write_table(pred, f"{output.rstrip('/')}/predictions", partition_by=["label"])
        sinks.write_table(unseen_values(score, history), f"{output.rstrip('/')}/unseen", fmt="json")
    return pred


def tree_model_scoring(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Boosted trees per rate label, trained on the match table with its weighted, augmented copies."""
    history = read_table(spark, root, "match_history")
    score = upcoming_match_features(spark, root, run_date)
    return models.fit_tree_models(history, score)


def grouped_grid_search(spark: SparkSession, root: str) -> DataFrame:
    return models.grouped_grid_search(read_table(spark, root, "match_history"))


def similar_match_forecast(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    history = read_table(spark, root, "match_history")
    targets = upcoming_match_features(spark, root, run_date)
    return fc.similar_match_forecast(targets, history, models.RATE_LABELS)


def fallback_mean_forecast(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    history = read_table(spark, root, "match_history")
    targets = upcoming_match_features(spark, root, run_date)
    return fc.fallback_mean_forecast(targets, history, models.RATE_LABELS)


def recent_actives(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Mean free and paid daily actives over the last ``days`` days of the series (one row)."""
    dau = daily_active_users(read_table(spark, root, "daily_watch"))
    last = dau.agg(F.max("ds").alias("_last"))
    from ..functions.windows import attach_totals
    return attach_totals(dau, last).where(F.col("ds") > F.date_sub("_last", days)).agg(
        F.avg("free_vv").alias("free_actives"), F.avg("sub_vv").alias("sub_actives"))


def match_forecast_inputs(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Per requested match: actives, predicted rates, watch times, sessions, length, break seconds, funding."""
    from ..functions.windows import attach_totals
    pred = rate_model_scoring(spark, root, run_date)
    wide = pred.groupBy("content_id").pivot("label", models.RATE_LABELS).agg(F.first("prediction"))
    feats = upcoming_match_features(spark, root, run_date).select(
        "content_id", "tournament_id", "duration_minutes", "break_seconds", "funding").dropDuplicates(["content_id"])
    # Actives on a match day: the tournament's mean over its past match days (match days draw far
    # more viewers than ordinary days), else the mean of the last 30 days of the series.
    from ..operators.audience import tournament_avg_dau
    from ..operators.catalogue import live_matches
    dau = daily_active_users(read_table(spark, root, "daily_watch"))
    per_t = tournament_avg_dau(dau, live_matches(read_table(spark, root, "match_catalogue"))).select(
        "tournament_id", F.col("avg_free").alias("_tf"), F.col("avg_paid").alias("_tp"))
    j = attach_totals(feats.join(wide, "content_id").join(per_t, "tournament_id", "left"), recent_actives(spark, root))
    j = (j.withColumn("free_actives", F.coalesce("_tf", "free_actives"))
         .withColumn("sub_actives", F.coalesce("_tp", "sub_actives")))
    return j.select(
        F.col("tournament_id").alias("tournament"), "content_id", "free_actives", "sub_actives",
        F.greatest(F.col(RATE_PAIRS["rate"][0]), F.lit(0.0)).alias("free_rate"),
        F.greatest(F.col(RATE_PAIRS["rate"][1]), F.lit(0.0)).alias("sub_rate"),
        F.greatest(F.col(RATE_PAIRS["wt"][0]), F.lit(0.0)).alias("free_wt"),
        F.greatest(F.col(RATE_PAIRS["wt"][1]), F.lit(0.0)).alias("sub_wt"),
        F.greatest(F.col(RATE_PAIRS["sessions"][0]), F.lit(0.0)).alias("free_sessions"),
        F.greatest(F.col(RATE_PAIRS["sessions"][1]), F.lit(0.0)).alias("sub_sessions"),
        F.col("duration_minutes").cast("double").alias("match_length"), F.col("break_seconds").cast("double"),
        (F.col("funding") == "AVOD").alias("ad_funded"))


def match_inventory_forecast(spark: SparkSession, root: str, run_date: str | None = None,
                             retention: float = 1.0) -> DataFrame:
    """Mid-roll and pre-roll inventory and reach per requested match and per tournament."""
    return fc.match_inventory(match_forecast_inputs(spark, root, run_date), retention)


def tier_split(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Each requested match's forecast split by tier watch-time share (inventory) and viewer share (reach)."""
    inp = match_forecast_inputs(spark, root, run_date)
    inv = fc.match_inventory(inp).where(F.col("content_id").isNotNull()).select("content_id", "inventory", "reach")
    v = inp.select("content_id", (F.col("free_actives") * F.col("free_rate")).alias("free_viewers"),
                   (F.col("sub_actives") * F.col("sub_rate")).alias("sub_viewers"), "free_wt", "sub_wt")
    return fc.split_by_tier(inv.join(v, "content_id"))


def bias_correction(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Watch-time-per-viewer predictions corrected by each tier's mean past residual.

    Past residuals compare the match table's measured watch time with predictions of models that
    had not seen the match's tournament; on rows a model was trained on they would average 0.
    """
    history = read_table(spark, root, "match_history")
    labels = list(RATE_PAIRS["wt"])
    unseen = models.held_out_predictions(history, labels)
    new, _ = models.fit_rate_models(history, upcoming_match_features(spark, root, run_date), labels)
    tier = F.when(F.col("label") == labels[0], F.lit("free")).otherwise(F.lit("paid"))
    actual = history.select("content_id", F.explode(F.array(
        F.struct(F.lit("free").alias("tier"), F.col(labels[0]).alias("actual")),
        F.struct(F.lit("paid").alias("tier"), F.col(labels[1]).alias("actual")))).alias("a")).select(
        "content_id", "a.tier", F.when(F.col("a.actual") >= 0, F.col("a.actual")).alias("actual"))
    past = (new.limit(0) if unseen is None else unseen).select(
        "content_id", tier.alias("tier"), F.col("prediction").alias("predicted")).join(actual, ["content_id", "tier"])
    return fc.correct_bias(past, new.select("content_id", tier.alias("tier"), F.col("prediction").alias("predicted")))


def audience_base_extrapolation(spark: SparkSession, root: str, anchor_a: str | None = None,
                                anchor_b: str | None = None, run_date: str | None = None) -> DataFrame:
    """Daily actives projected to requested match dates along the slope between two anchor dates.

    Anchors default to the last date of the series and the date 30 days before it.
    """
    dau = daily_active_users(read_table(spark, root, "daily_watch"))
    last = dau.agg(F.max("ds")).first()[0]
    b = anchor_b or (last.isoformat() if last else "1970-01-01")
    a = anchor_a or F.date_sub(F.lit(b).cast("date"), 30)
    if not isinstance(a, str):
        a = dau.sparkSession.range(1).select(F.date_format(a, "yyyy-MM-dd")).first()[0]
    day = run_date or reqjobs.latest_fetch_day(spark, root)
    targets = sorted({r["d"].isoformat() for r in reqjobs.request_snapshot_upsert(spark, root, day)
                      .where("to_forecast").select(F.col("match_date").alias("d")).distinct().collect() if r["d"]})
    return fc.extrapolate_base(dau, a, b, targets)


def daily_actives_forecast(spark: SparkSession, root: str, horizon: int = 365, run_date: str | None = None) -> DataFrame:
    """Free and paid daily actives a year ahead, following the actuals, with event days from requests."""
    dau = daily_active_users(read_table(spark, root, "daily_watch"))
    s = dau.select(F.explode(F.array(
        F.struct(F.lit("free_vv").alias("series"), F.col("free_vv").cast("double").alias("y")),
        F.struct(F.lit("sub_vv").alias("series"), F.col("sub_vv").cast("double").alias("y")))).alias("s"), "ds").select(
        "s.series", "ds", "s.y")
    cal = reqjobs.event_calendar(spark, root, run_date)
    f = ser.forecast_series(s, horizon, cal)
    cut = dau.agg(F.date_add(F.max("ds"), 1)).first()[0]
    spliced = ser.splice_series(s, f, cut.isoformat() if cut else "1970-01-01")
    return spliced.join(f.select("series", "ds", "yhat", "yhat_lower", "yhat_upper"), ["series", "ds"], "left")


def placement_series(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.adevents import placement_inventory
    return placement_inventory(read_table(spark, root, "ad_events")).select(
        F.col("placement").alias("series"), "ds", F.col("y").cast("double").alias("y"))


def placement_inventory_forecast(spark: SparkSession, root: str, horizon: int = 90,
                                 export: str | None = None) -> DataFrame:
    """Daily on-demand inventory per placement forecast ``horizon`` days ahead.

    With ``export`` the forecast is written as nested JSON: placement -> date -> forecast.
    """
    f = ser.forecast_series(placement_series(spark, root), horizon)
    if export:
        nested = (f.where(F.col("y").isNull()).groupBy("series").agg(F.map_from_entries(F.array_sort(F.collect_list(
            F.struct(F.date_format("ds", "yyyy-MM-dd"), F.round("yhat").cast("bigint"))))).alias("forecast"))
            .select(F.col("series").alias("placement"), "forecast"))
        nested.coalesce(1).write.mode("overwrite").json(export)
    return f


def rolling_origin_backtest(spark: SparkSession, root: str, initial: int = 270, step: int = 90,
                            horizon: int = 90) -> DataFrame:
    """Rolling-origin errors per fold for the daily-actives and placement series."""
    dau = daily_active_users(read_table(spark, root, "daily_watch"))
    s = dau.select(F.lit("vv").alias("series"), "ds", F.col("vv").cast("double").alias("y")).unionByName(
        placement_series(spark, root))
    return ser.backtest_series(s, initial, step, horizon, reqjobs.event_calendar(spark, root))


def tournament_holdout_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well daily actives of each past tournament are forecast from the days before and after it."""
    from ..operators.catalogue import live_matches, with_match_day
    dau = daily_active_users(read_table(spark, root, "daily_watch"))
    s = dau.select("ds", F.inline(F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).alias("y")) for c in ("vv", "sub_vv")])))
    matches = with_match_day(live_matches(read_table(spark, root, "match_catalogue"))).where("season_id IS NOT NULL")
    periods = matches.groupBy(F.col("season_id").alias("period")).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    return ser.holdout_errors(s, periods, reqjobs.event_calendar(spark, root)).withColumnsRenamed(
        {"period": "season_id", "first": "first_date", "last": "last_date"})
