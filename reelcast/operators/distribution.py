"""Cohort share distributions: imputation, smoothing, seeding, restriction and allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import attach_totals
from .measures import trunc6


def _missing(c):
    return F.col(c).isNull() | (F.col(c) == "")


def impute_proportionally(df: DataFrame, dims: list[str], measures: list[str], keys: list[str] = ()) -> DataFrame:
    """Spread rows with a missing dimension value over the known values by their global shares.

    Shares per value and measure are computed once on the input, over rows where the value is
    known. Then, one dimension after another, each row missing that dimension becomes one row per
    known value with each measure times its own share, and rows are re-summed by all dimensions so
    the fan-out never compounds. A dimension without known values keeps its rows, with null.
    Measure totals are unchanged. Columns in ``keys`` are kept as they are.
    """
    base = df.select(*keys, *[F.when(~_missing(d), F.col(d)).alias(d) for d in dims],
                     *[F.col(m).cast("double").alias(m) for m in measures])
    shares = {}
    for d in dims:
        per = base.where(F.col(d).isNotNull()).groupBy(d).agg(*[F.sum(m).alias(f"_s_{m}") for m in measures])
        tot = per.agg(*[F.sum(f"_s_{m}").alias(f"_t_{m}") for m in measures])
        shares[d] = attach_totals(per, tot).select(
            F.col(d).alias("_v"),
            *[F.try_divide(F.col(f"_s_{m}"), F.col(f"_t_{m}")).alias(f"_sh_{m}") for m in measures])
    cur = base
    for d in dims:
        # The shares have one row for each value of a demographic or viewing dimension, however many facts there are.
        # Rows missing the dimension meet every known value of it (the fan-out is the point);
        # rows that have it, or whose dimension has no known value at all, pass through once.
        # Each step reads the previous one once, so the plan grows linearly with the dimensions.
        probe = cur.withColumn("_k", F.when(F.col(d).isNull(), F.lit(1)))
        spread = probe.join(F.broadcast(shares[d].withColumn("_k", F.lit(1))), "_k", "left")
        cur = (spread.select(*keys, *[F.coalesce(F.col(d), F.col("_v")).alias(d) if x == d else F.col(x) for x in dims],
                             *[(F.col(m) * F.coalesce(F.col(f"_sh_{m}"), F.lit(1.0))).alias(m) for m in measures])
               .groupBy(*keys, *dims).agg(*[F.sum(m).alias(m) for m in measures]))
    return cur


def day_shares(facts: DataFrame, day: str, key: str | list[str], measure: str) -> DataFrame:
    """Share of each key within its day: measure / day total."""
    keys = [key] if isinstance(key, str) else list(key)
    per = facts.groupBy(day, *keys).agg(F.sum(measure).alias("_m"))
    tot = per.groupBy(day).agg(F.sum("_m").alias("_t"))
    return per.join(tot, day).select(day, *keys, F.try_divide(F.col("_m"), F.col("_t")).alias("share"))


def ewma_weights(days: DataFrame, day: str, alpha: float, lag: int = 1) -> DataFrame:
    """Weight of each used day in an EWMA seeded with the first day: closed form of the recursion.

    With T used days (the newest ``lag`` days left out), day 1 weighs (1-a)^(T-1) and day t >= 2
    weighs a(1-a)^(T-t). The day table is calendar-sized, so one window over it is cheap.
    """
    w = Window.orderBy(day)
    ordered = days.select(day).distinct().withColumn("_i", F.row_number().over(w))
    total = ordered.agg(F.max("_i").alias("_n"))
    ordered = attach_totals(ordered, total).withColumn("_T", F.col("_n") - lag).where(F.col("_i") <= F.col("_T"))
    weight = F.when(F.col("_i") == 1, F.pow(F.lit(1 - alpha), F.col("_T") - 1)).otherwise(
        F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("_T") - F.col("_i")))
    return ordered.select(day, weight.alias("_w"))


def ewma_shares(facts: DataFrame, day: str, key: str | list[str], measure: str, alpha: float = 0.2,
                lag: int = 1) -> DataFrame:
    """Smoothed share per key over ordered days (absent = 0), seeded with the first day."""
    keys = [key] if isinstance(key, str) else list(key)
    sh = day_shares(facts, day, keys, measure)
    weights = ewma_weights(facts, day, alpha, lag)
    return sh.join(weights, day).groupBy(*keys).agg(F.sum(F.col("share") * F.col("_w")).alias("share"))


def recency_weighted_shares(daily: DataFrame, day: str = "day", key: str | list[str] = "cohort", alpha: float = 0.2,
                            measures: tuple[str, ...] = ("share",)) -> DataFrame:
    """Sum of share x a(1-a)^(r-1), r the recency rank among the days the key is present."""
    keys = [key] if isinstance(key, str) else list(key)
    ranked = daily.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(day))))
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("_r") - 1)
    return ranked.groupBy(*keys).agg(*[F.sum(F.col(m) * weight).alias(m) for m in measures])


def seed_unseen_languages(shares: DataFrame, required: list[str], dim: str = "language",
                          measures: tuple[str, ...] = ("share",)) -> DataFrame:
    """Clone the smallest language's rows for each required language without history; renormalise.

    The smallest language is the one with the least of the first measure. It stands in for all measures.
    """
    totals = shares.groupBy(dim).agg(*[F.sum(m).alias(f"_w_{m}") for m in measures])
    smallest = totals.orderBy(f"_w_{measures[0]}", dim).limit(1)
    req = shares.sparkSession.createDataFrame([(r,) for r in sorted(set(required))], f"{dim} string")
    missing = req.join(totals, dim, "left_anti")
    source = shares.join(F.broadcast(smallest.select(dim)), dim, "left_semi").drop(dim)
    # The missing languages are part of a list that was passed in.
    clones = source.withColumn("_one", F.lit(1)).join(F.broadcast(missing.withColumn("_one", F.lit(1))), "_one")
    scale = attach_totals(missing.agg(F.count("*").alias("_k")), smallest.drop(dim))
    scaled = {m: F.col(m) / (1 + F.col("_k") * F.coalesce(f"_w_{m}", F.lit(0.0))) for m in measures}
    return attach_totals(shares.unionByName(clones.select(*shares.columns)), scale).withColumns(scaled).select(*shares.columns)


def restrict_and_rescale(rows: DataFrame, allowed: DataFrame, measures: list[str],
                         key: str = "content_id") -> DataFrame:
    """Keep a content's allowed languages, then platforms, rescaling each measure to its previous total.

    ``allowed`` has (key, languages, platforms); an empty or missing list allows everything.
    """
    r = rows.join(allowed, key, "left")

    def ok(col, wanted):
        return (F.coalesce(F.size(wanted), F.lit(0)) <= 0) | F.array_contains(wanted, F.col(col))

    # Rescaling after each of the two steps comes to one factor per content: everything over what both steps keep.
    kept = ok("language", "languages") & ok("platform", "platforms")
    totals = r.groupBy(key).agg(*[F.sum(m).alias(f"_all_{m}") for m in measures],
                                *[F.sum(F.when(kept, F.col(m))).alias(f"_kept_{m}") for m in measures])
    scaled = {m: F.col(m) * F.try_divide(F.col(f"_all_{m}"), F.col(f"_kept_{m}")) for m in measures}
    return r.where(kept).join(totals, key).withColumns(scaled).select(*rows.columns)


def restricted_shares(contents: DataFrame, shares: DataFrame, keys: list[str]) -> DataFrame:
    """Each content with the cohort shares of its allowed ``languages`` and ``platforms``, scaled to their former total.

    An empty or missing list allows everything. The scaling reduces to one factor per content and measure, taken from
    the small language x platform marginals, and contents meet cohorts by language, so none meets a row it cannot keep.
    """
    marginals = shares.groupBy("language", "platform").agg(F.sum("inventory_share").alias("_i"), F.sum("reach_share").alias("_r"))
    everything = F.coalesce(F.size("languages"), F.lit(0)) <= 0
    spoken = marginals.agg(F.collect_set("language").alias("_spoken"))  # one row: the languages of a platform
    wanted = attach_totals(contents, spoken).withColumn(
        "language", F.explode(F.array_distinct(F.when(everything, F.col("_spoken")).otherwise(F.col("languages"))))).drop("_spoken")
    fits = (F.coalesce(F.size("platforms"), F.lit(0)) <= 0) | F.array_contains("platforms", F.col("platform"))
    kept = wanted.join(marginals, "language").where(fits).groupBy(*keys).agg(F.sum("_i").alias("_ki"), F.sum("_r").alias("_kr"))
    factors = attach_totals(kept, marginals.agg(F.sum("_i").alias("_ti"), F.sum("_r").alias("_tr"))).select(
        *keys, F.try_divide("_ti", "_ki").alias("_fi"), F.try_divide("_tr", "_kr").alias("_fr"))
    return (wanted.join(shares, "language").where(fits).join(factors, keys)
            .withColumn("inventory_share", F.col("inventory_share") * F.col("_fi"))
            .withColumn("reach_share", F.col("reach_share") * F.col("_fr")).drop("_fi", "_fr", "languages", "platforms"))


def allocate_forecast(totals: DataFrame, shares: DataFrame, allowed: DataFrame,
                      dims=("language", "platform", "country", "city", "state", "cohort")) -> DataFrame:
    """Split each content's forecast inventory and reach over cohort shares.

    Allocations of less than one slot or viewer are left out, and so are cities of one letter.
    """
    sh = shares.where(F.col("inventory_share").isNotNull() & F.col("reach_share").isNotNull())
    best = totals.groupBy("content_id").agg(F.max_by(F.struct("inventory", "reach"), "inventory").alias("t"))
    out = restricted_shares(best.join(allowed, "content_id", "left"), sh, ["content_id"]).select(
        "content_id", *dims, trunc6(F.col("t.inventory") * F.col("inventory_share")).alias("inventory"),
        trunc6(F.col("t.reach") * F.col("reach_share")).alias("reach"))
    return worth_serving(out)


def worth_serving(allocated: DataFrame) -> DataFrame:
    """Allocations of at least one slot and one viewer, without cities of one letter."""
    return allocated.where((F.col("inventory") >= 1) & (F.col("reach") >= 1) & (F.coalesce(F.length("city"), F.lit(0)) != 1))


MESSAGE_FIELDS = ["content_id", "language", "platform", "country", "city", "state", "cohort", "inventory", "reach"]


def forecast_messages(alloc: DataFrame) -> DataFrame:
    """(key, value) messages: content id and a JSON object of the nine forecast fields, nulls kept."""
    kept = alloc.where((F.col("inventory") >= 1) & (F.col("reach") >= 1))
    value = F.to_json(F.struct(*[F.col(c).cast("bigint").alias(c) if c in ("inventory", "reach") else F.col(c)
                                 for c in MESSAGE_FIELDS]), {"ignoreNullFields": "false"})
    return kept.select(F.col("content_id").alias("key"), value.alias("value"))
