"""Share jobs over measured cohort facts: imputation, smoothing, seeding, restriction, allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.segments import comma_tags, cohort_key, decode_cohort
from ..operators import adevents as ad
from ..operators import distribution as dist
from ..functions.windows import attach_totals, each_with_each
from ..operators.measures import trunc6
from ..operators.targeting_config import device_price_values
from ..session import checkpoint_dir
from ..sources import sinks
from ..sources.tables import latest_partitions, read_table, table_version
from . import measurement
from . import requests as reqjobs


def cohort_facts(spark: SparkSession, root: str, facts_path: str | None = None) -> DataFrame:
    """Daily mid-roll cohort facts of every day (cd, content, playout, language, ..., ad_time, reach).

    Reads the written fact table when ``facts_path`` is given; otherwise measures every day and
    checkpoints the result to the shared checkpoint folder, so the share jobs that read the facts
    several times measure them once.
    """
    if facts_path:
        return spark.read.parquet(facts_path)
    key = (id(spark), root)
    version = table_version(spark, root, "watch_events", "break_log", "ad_events", "targeting_config")
    if key not in _FACTS or _FACTS[key][0] != version:
        checkpoint_dir(spark)
        _FACTS[key] = version, measurement.cohort_inventory_backfill(spark, root).checkpoint(eager=True)
    return _FACTS[key][1]


# Checkpointed facts per session and data folder, so the share, density and report jobs of one
# application measure the facts once. Files added to the tables since then make them stale.
_FACTS: dict = {}


def decoded_facts(spark: SparkSession, root: str) -> DataFrame:
    """Cohort facts with gender, age band and affluence decoded from the cohort key."""
    dv = device_price_values(read_table(spark, root, "targeting_config"))
    facts = cohort_facts(spark, root)
    parts = decode_cohort(F.col("cohort"), dv)
    return facts.select("cd", "content_id", parts["gender"].alias("gender"), parts["age"].alias("age_bucket"),
                        parts["nccs"].alias("nccs"), "language", "platform", "country", "city", "state", "cohort",
                        "ad_time", "reach")


IMPUTED_DIMS = ["gender", "age_bucket", "nccs", "language", "platform", "country"]


def proportional_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Spread cohort facts with unknown demographic or viewing dimensions over the known values."""
    facts = decoded_facts(spark, root).withColumn("reach", F.col("reach").cast("double"))
    return dist.impute_proportionally(facts, IMPUTED_DIMS, ["ad_time", "reach"])


def ewma_cohort_shares(spark: SparkSession, root: str, alpha: float = 0.2, lag: int = 1) -> DataFrame:
    """Smoothed ad-time share per cohort over past match days."""
    facts = cohort_facts(spark, root).select(F.col("cd").alias("day"), "cohort", "ad_time")
    return dist.ewma_shares(facts, "day", "cohort", "ad_time", alpha, lag)


def preroll_daily_shares(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of live pre-roll opportunities per targeting cohort key."""
    dv = device_price_values(read_table(spark, root, "targeting_config"))
    ev = read_table(spark, root, "ad_events").where(
        (F.lower("ad_placement") == "preroll") & (F.lower("content_type") == "sport_live"))
    keyed = ev.select(F.col("cd").alias("day"), cohort_key(comma_tags("user_segment"), dv).alias("cohort"),
                      F.lit(1.0).alias("n"))
    return dist.day_shares(keyed, "day", "cohort", "n")


def recency_weighted_shares(spark: SparkSession, root: str, alpha: float = 0.2) -> DataFrame:
    return dist.recency_weighted_shares(preroll_daily_shares(spark, root), "day", "cohort", alpha)


def required_languages(spark: SparkSession, root: str, run_date: str | None = None) -> list[str]:
    """Languages requested for matches still to be forecast (a short list from the request table)."""
    up = reqjobs.request_snapshot_upsert(spark, root, run_date)
    rows = up.where("to_forecast").select(F.explode("languages").alias("l")).select(
        F.lower(F.trim("l")).alias("l")).distinct().collect()
    return sorted(r["l"] for r in rows if r["l"])


def language_seeding(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Smoothed (language, cohort) shares with required languages seeded from the smallest language."""
    facts = cohort_facts(spark, root).select(F.col("cd").alias("day"), "language", "cohort", "ad_time")
    shares = dist.ewma_shares(facts, "day", ["language", "cohort"], "ad_time")
    return dist.seed_unseen_languages(shares, required_languages(spark, root, run_date))


def request_allowed_lists(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Allowed languages and platforms per resolved content id, from the newest request snapshot."""
    day = run_date or reqjobs.latest_fetch_day(spark, root)
    resolved = reqjobs.request_content_resolution(spark, root, day)
    up = reqjobs.request_snapshot_upsert(spark, root, day).join(
        reqjobs.requested_matches(spark, root, day).select("tournament_id", "match_id", "platforms"), ["tournament_id", "match_id"])
    return (up.join(resolved, ["tournament_id", "match_id"])
            .select("content_id", F.transform("languages", lambda x: F.lower(F.trim(x))).alias("languages"),
                    F.transform("platforms", lambda x: F.lower(F.trim(x))).alias("platforms"))
            .dropDuplicates(["content_id"]))


def restrict_and_rescale(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Measured cohort inventory and reach per content restricted to the request's languages and platforms."""
    facts = cohort_facts(spark, root).groupBy("content_id", "language", "platform", "cohort").agg(
        (F.sum("ad_time") / 10).alias("inventory"), F.sum("reach").cast("double").alias("reach"))
    return dist.restrict_and_rescale(facts, request_allowed_lists(spark, root, run_date), ["inventory", "reach"])


SHARE_DIMS = ["language", "platform", "country", "city", "state", "cohort"]


def custom_cohort_shares(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Share of watch time and reach per custom-cohort combination (null combination included).

    Viewing of other genres is left out; viewing of an unknown genre counts.
    """
    reach = reqjobs.custom_cohort_reach_daily(spark, root, run_date).where("is_cricket is not false")
    tot = reach.agg(F.sum("watch_time").alias("_w"), F.sum("reach").alias("_r"))
    return attach_totals(reach.groupBy(F.col("segments").alias("custom")).agg(
        F.sum("watch_time").alias("w"), F.sum("reach").alias("r")), tot).select(
        "custom", F.try_divide(F.col("w"), F.col("_w")).alias("custom_inventory_share"),
        F.try_divide(F.col("r").cast("double"), F.col("_r")).alias("custom_reach_share"))


def regular_shares(spark: SparkSession, root: str, facts_path: str | None = None) -> DataFrame:
    """Smoothed inventory and reach share per cohort tuple over past match days."""
    facts = cohort_facts(spark, root, facts_path).withColumnRenamed("cd", "day")
    inv = dist.ewma_shares(facts, "day", SHARE_DIMS, "ad_time").withColumnRenamed("share", "inventory_share")
    rch = dist.ewma_shares(facts.withColumn("reach", F.col("reach").cast("double")), "day", SHARE_DIMS, "reach") \
        .withColumnRenamed("share", "reach_share")
    rch = rch.select(*[F.col(c).alias(f"_r_{c}") for c in SHARE_DIMS], "reach_share")
    on = [inv[c].eqNullSafe(rch[f"_r_{c}"]) for c in SHARE_DIMS]
    return inv.join(rch, on, "full").select(
        *[F.coalesce(inv[c], rch[f"_r_{c}"]).alias(c) for c in SHARE_DIMS],
        F.coalesce("inventory_share", F.lit(0.0)).alias("inventory_share"),
        F.coalesce("reach_share", F.lit(0.0)).alias("reach_share"))


def cohort_share_forecast(spark: SparkSession, root: str, run_date: str | None = None,
                          facts_path: str | None = None) -> DataFrame:
    """Expected inventory and reach share per cohort tuple and custom-cohort combination for upcoming matches.

    Regular shares are smoothed over past match days; languages requested but never measured
    are seeded from the smallest language; custom-cohort shares multiply in, assuming the two are
    independent (the custom side has one row per advertiser combination).
    """
    reg = regular_shares(spark, root, facts_path)
    required = required_languages(spark, root, run_date)
    seeded = dist.seed_unseen_languages(reg, required, measures=("inventory_share", "reach_share"))
    custom = custom_cohort_shares(spark, root, run_date)
    return each_with_each(seeded, custom).select(
        *SHARE_DIMS, "custom", (F.col("inventory_share") * F.col("custom_inventory_share")).alias("inventory_share"),
        (F.col("reach_share") * F.col("custom_reach_share")).alias("reach_share"))


def cohort_forecast_allocation(spark: SparkSession, root: str, run_date: str | None = None,
                               output: str | None = None, facts_path: str | None = None) -> DataFrame:
    """Each requested match's forecast inventory and reach split over cohort tuples.

    With ``output`` the allocation is written partitioned by content id.
    """
    from .forecasting import match_inventory_forecast
    totals = match_inventory_forecast(spark, root, run_date).where(F.col("content_id").isNotNull()).select(
        "content_id", "inventory", "reach")
    shares = regular_shares(spark, root, facts_path)
    out = dist.allocate_forecast(totals, shares, request_allowed_lists(spark, root, run_date))
    if output:
        sinks.write_table(out, output, partition_by=["content_id"])
    return out


def cohort_forecast_messages(spark: SparkSession, root: str, run_date: str | None = None,
                             topic: str | None = None, bootstrap: str | None = None) -> DataFrame:
    """One JSON message per allocated cohort forecast, keyed by content id.

    With ``topic`` and ``bootstrap`` the messages are published in one batch write to that topic
    (needs the Kafka connector on the classpath).
    """
    alloc = cohort_forecast_allocation(spark, root, run_date)
    msgs = dist.forecast_messages(alloc)
    if topic and bootstrap:
        msgs.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save()
    return msgs


def preroll_forecast_allocation(spark: SparkSession, root: str, run_date: str | None = None, days: int = 15,
                                output: str | None = None) -> DataFrame:
    """Each upcoming match's forecast pre-roll inventory and reach, split over the audience of recent pre-rolls.

    Shares come from the latest ``days`` dates before the run date that have live pre-rolls. With ``output`` the
    forecast is written partitioned by tournament.
    """
    from .forecasting import match_inventory_forecast
    day = run_date or reqjobs.latest_fetch_day(spark, root)
    measures = ("inventory", "reach")
    recent = latest_partitions(ad.live_prerolls(read_table(spark, root, "ad_events")), day, days)
    facts = ad.preroll_cohorts(recent, ["cd"]).fillna("", ad.PREROLL_DIMS)
    others = [d for d in ad.PREROLL_DIMS if d not in ("gender", "age_bucket")]
    facts = dist.impute_proportionally(facts, ["gender", "age_bucket"], list(measures), ["cd", *others]).fillna("", ad.PREROLL_DIMS)
    sums = facts.groupBy("cd").agg(*[F.sum(m).alias(f"_{m}") for m in measures])
    daily = facts.join(sums, "cd").withColumns({m: F.try_divide(m, f"_{m}") for m in measures})
    shares = dist.recency_weighted_shares(daily, "cd", ad.PREROLL_DIMS, measures=measures)
    shares = attach_totals(shares, shares.agg(*[F.sum(m).alias(f"_{m}") for m in measures])).select(
        *ad.PREROLL_DIMS, *[F.try_divide(m, f"_{m}").alias(f"{m}_share") for m in measures])

    forecast = (match_inventory_forecast(spark, root, run_date).where("content_id is not null").groupBy("content_id")
                .agg(F.max(F.struct("preroll", "reach")).alias("t")))
    allowed = reqjobs.requested_matches(spark, root, day).where("to_forecast").select(
        "tournament_id", "match_id", *[F.transform(c, lambda x: F.lower(F.trim(x))).alias(c) for c in ("languages", "platforms")])
    matches = (allowed.join(reqjobs.request_content_resolution(spark, root, day), ["tournament_id", "match_id"])
               .join(forecast, "content_id")
               .select(*allowed.columns, F.col("t.preroll").alias("match_inventory"), F.col("t.reach").alias("match_reach")))
    split = dist.restricted_shares(matches, shares, ["tournament_id", "match_id"])
    out = dist.worth_serving(split.select(
        "tournament_id", "match_id", *ad.PREROLL_DIMS, "match_inventory", "match_reach", "inventory_share", "reach_share",
        *[trunc6(F.col(f"match_{m}") * F.col(f"{m}_share")).alias(m) for m in measures]))
    if output:
        sinks.write_table(out, output, partition_by=["tournament_id"])
    return out
