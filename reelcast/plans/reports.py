"""Report jobs over cohort facts and forecasts: top cohorts, concentration, coverage, evaluation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.segments import cohort_key, comma_tags
from ..operators import forecast as fc
from ..operators import models
from ..operators import reports as rep
from ..operators.targeting_config import device_price_values
from ..sources.tables import read_table
from .distribution import cohort_facts


def top_cohorts_series(spark: SparkSession, root: str, k: int = 10, facts_path: str | None = None) -> DataFrame:
    return rep.top_cohorts_series(cohort_facts(spark, root, facts_path), k)


def reach_concentration_curve(spark: SparkSession, root: str, facts_path: str | None = None) -> DataFrame:
    return rep.concentration_curve(cohort_facts(spark, root, facts_path))


def dimension_coverage_cut(spark: SparkSession, root: str, threshold: float = 0.6,
                           facts_path: str | None = None) -> DataFrame:
    facts = cohort_facts(spark, root, facts_path).withColumnRenamed("ad_time", "weight")
    return rep.coverage_cut(facts, ["language", "platform", "city", "state", "cohort"], "weight", threshold)


def top_cohort_rank_stability(spark: SparkSession, root: str, day_a: str | None = None, day_b: str | None = None,
                              facts_path: str | None = None) -> DataFrame:
    """Top-fifth cohorts by reach that stayed, left or entered between two days (default: the last two)."""
    facts = cohort_facts(spark, root, facts_path)
    if day_a is None or day_b is None:
        last = [r["cd"] for r in facts.select("cd").distinct().orderBy(F.desc("cd")).limit(2).collect()]
        day_b = day_b or (last[0] if last else "")
        day_a = day_a or (last[-1] if last else "")
    return rep.rank_stability(facts, day_a, day_b)


def share_smoothing_backtest(spark: SparkSession, root: str, facts_path: str | None = None) -> DataFrame:
    facts = cohort_facts(spark, root, facts_path).select(F.col("cd").alias("day"), "cohort", "ad_time")
    return rep.share_smoothing_backtest(facts)


def distribution_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per content, the cohort distribution of watch heartbeats against that of its ad opportunities."""
    from ..functions.segments import segment_tags
    dv = device_price_values(read_table(spark, root, "targeting_config"))
    we = read_table(spark, root, "watch_events").where(F.col("content_id").isNotNull())
    a = we.select(F.col("content_id").alias("group"), cohort_key(segment_tags("user_segments"), dv).alias("cohort"),
                  F.lit(1.0).alias("value"))
    ae = read_table(spark, root, "ad_events")
    b = ae.select(F.col("content_id").alias("group"), cohort_key(comma_tags("user_segment"), dv).alias("cohort"),
                  F.lit(1.0).alias("value"))
    return fc.compare_distributions(a, b)


def _latest_tournament(history: DataFrame) -> str:
    return history.groupBy("tournament").agg(F.max("date").alias("d")).orderBy(F.desc("d"), F.desc("tournament")).first()["tournament"]


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the rate models on the latest tournament, held out from training, per label."""
    history = read_table(spark, root, "match_history")
    held = _latest_tournament(history)
    train = history.where(F.col("tournament") != held)
    test = history.where(F.col("tournament") == held)
    pred, _ = models.fit_rate_models(train, test)
    actual = test.select("content_id", F.explode(F.array(*[
        F.struct(F.lit(l).alias("label"), F.col(l).alias("actual")) for l in models.RATE_LABELS])).alias("a")).select(
        "content_id", "a.label", F.when(F.col("a.actual") >= 0, F.col("a.actual")).alias("actual"))
    rows = pred.join(actual, ["content_id", "label"]).select(
        F.col("label").alias("group"), F.col("content_id").alias("id"), "actual", F.col("prediction").alias("forecast"))
    return fc.forecast_errors(rows)


def floor_predictions(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Rule-based forecasts of requested matches raised to each label's mean minus one deviation of the actuals."""
    from .features import upcoming_match_features
    history = read_table(spark, root, "match_history")
    raw = fc.fallback_mean_forecast(upcoming_match_features(spark, root, run_date), history, models.RATE_LABELS)
    pred = raw.select(F.col("target").alias("content_id"), "label", F.col("forecast").alias("prediction"))
    ref = history.select(F.explode(F.array(*[F.struct(F.lit(l).alias("label"), F.col(l).alias("value"))
                                             for l in models.RATE_LABELS])).alias("r")).select(
        "r.label", F.when(F.col("r.value") >= 0, F.col("r.value")).alias("value"))
    return models.floor_predictions(pred, ref)


def forecast_scorecard(spark: SparkSession, root: str, folds: int = 4) -> DataFrame:
    """Measured totals of all past matches beside similarity and rule forecasts made without their tournament.

    The tournaments, a short list, are dealt out to ``folds`` forecasts; matches without one count as a tournament.
    """
    history = read_table(spark, root, "match_history")
    tournament = F.coalesce("tournament", F.lit(""))
    names = sorted(r[0] for r in history.select(tournament).distinct().collect())
    labels = ["total_inventory", "total_reach"]
    actuals = history.select("content_id", F.col("total_inventory").alias("inventory"), F.col("total_reach").alias("reach")).where(
        (F.col("inventory") >= 0) & (F.col("reach") >= 0))
    parts = []
    for k in range(max(1, min(folds, len(names)))):
        held = tournament.isin(names[k::folds])
        train, test = history.where(~held), history.where(held)
        parts.append(fc.similar_match_forecast(test, train, labels).withColumn("source", F.lit("similar")))
        parts.append(fc.fallback_mean_forecast(test, train, labels).drop("rule").withColumn("source", F.lit("fallback")))
    wide = reduce(DataFrame.unionByName, parts).groupBy(F.col("target").alias("content_id"), "source").agg(
        F.max(F.when(F.col("label") == "total_inventory", F.col("forecast"))).alias("inventory"),
        F.max(F.when(F.col("label") == "total_reach", F.col("forecast"))).alias("reach"))
    return fc.forecast_scorecard(actuals, wide)


def forecast_change_alerts(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Requested matches whose inventory forecast moved by more than 2x once the latest tournament was learned."""
    from .features import upcoming_match_features
    history = read_table(spark, root, "match_history")
    held = _latest_tournament(history)
    targets = upcoming_match_features(spark, root, run_date)
    prev = fc.similar_match_forecast(targets, history.where(F.col("tournament") != held), ["total_inventory"])
    new = fc.similar_match_forecast(targets, history, ["total_inventory"])
    return fc.forecast_change_alerts(prev.select(F.col("target").alias("content_id"), F.col("forecast").alias("inventory")),
                                     new.select(F.col("target").alias("content_id"), F.col("forecast").alias("inventory")))


# Alternative match conditions evaluated for every requested match (null keeps the match's own value).
DEFAULT_SCENARIOS = [
    ("as_requested", None, None, None),
    ("ad_funded", None, None, True),
    ("subscription", None, None, False),
    ("t20_length", 200.0, None, None),
    ("odi_length", 480.0, None, None),
]


def forecast_scenarios(spark: SparkSession, root: str, scenarios=None, run_date: str | None = None) -> DataFrame:
    from .forecasting import match_forecast_inputs
    sc = spark.createDataFrame(scenarios or DEFAULT_SCENARIOS,
                               "scenario string, match_length double, break_seconds double, ad_funded boolean")
    return fc.forecast_scenarios(match_forecast_inputs(spark, root, run_date), sc)


def segment_blend(spark: SparkSession, root: str) -> DataFrame:
    """Free and paid watching rates blended 0.75/0.25, the paid rate recovered from the reach rate, and free weight."""
    mh = read_table(spark, root, "match_history")

    def ok(c):
        return F.when(F.col(c) >= 0, F.col(c))

    rows = mh.select("content_id", ok("frees_watching_match_rate").alias("a"), ok("subscribers_watching_match_rate").alias("b"),
                     ok("reach_rate").alias("blend"), ok("total_frees_number").alias("segment_count_a"),
                     ok("total_subscribers_number").alias("segment_count_b"))
    return fc.blend_segments(rows)


def inventory_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Consensus mid-roll inventory per match and tournament from the overlap and concurrency estimates."""
    from ..operators.catalogue import live_matches
    from .measurement import concurrency_break_inventory, content_midroll_inventory
    t = live_matches(read_table(spark, root, "match_catalogue")).select("content_id", F.col("tournament_id").alias("tournament")).distinct()
    overlap = content_midroll_inventory(spark, root).where(F.col("level") == "content").select(
        F.col("id").alias("content_id"), F.lit("watch_overlap").alias("source"), F.col("inventory").cast("double"))
    conc = concurrency_break_inventory(spark, root).select("content_id", F.lit("concurrency").alias("source"), "inventory")
    est = overlap.unionByName(conc).join(t, "content_id")
    return fc.inventory_consensus(est)


def similar_tournament_match(spark: SparkSession, root: str) -> DataFrame:
    """For each requested season, the past tournament it resembles most (format, funding, type, name).

    All fetched requests count. A season's matches may differ in format, and the types it is compared by are those that past
    tournaments of its name had; the best of all combinations decides.
    """
    from ..operators.requests import parse_snapshots
    text = lambda c: F.lower(F.trim(c))
    history = read_table(spark, root, "match_history")
    good, _ = parse_snapshots(read_table(spark, root, "forecast_requests"))
    wanted = good.select(text("r.seasonName").alias("target"), text("r.tournamentType").alias("funding"), text("r.tournamentName").alias("name"),
                         F.explode(F.coalesce("r.matchDetails", "r.matchDetailsResponses")).alias("m"))
    wanted = wanted.where("target IS NOT NULL").select("target", "funding", "name", text("m.tournamentCategory").alias("format")).distinct()
    types = history.select(F.col("tournament").alias("name"), F.get("tournament_type", 0).alias("type")).distinct()
    return fc.similar_tournament(wanted.join(types, "name", "left"), history)


def share_error_by_dimension(spark: SparkSession, root: str, facts_path: str | None = None) -> DataFrame:
    """How well smoothed shares predict the next match day's inventory along each cohort dimension."""
    from ..functions.segments import decode_cohort
    parts = decode_cohort(F.col("cohort"), device_price_values(read_table(spark, root, "targeting_config")))
    facts = cohort_facts(spark, root, facts_path).withColumnRenamed("cd", "day").withColumns(parts)
    return rep.share_errors(facts, ["country", "platform", "city", "state", "nccs", "device", "gender", "age", "language"])
