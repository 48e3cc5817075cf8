"""Cohort density: map cohorts to targeting buckets, classify buckets by reach, drift and backtests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import attach_totals, global_rank_and_running_sum, rank_within

# Density thresholds: rank / n up to the first is super_dense, up to the sum of both is dense.
SUPER_DENSE_SHARE = 0.02
DENSE_WIDTH = 0.5

# Targeting attributes read from tags of the cohort key, and those read from fact columns.
TAG_ATTRIBUTES = {"AgeTag": "age", "GenderTag": "gender", "NCCSTag": "nccs", "DevicePriceTag": "device"}
COLUMN_ATTRIBUTES = {"LanguageTag": "language", "PlatformTag": "platform", "CityTag": "city", "StateTag": "state"}
BUCKET_COLUMNS = ["b_language", "b_platform", "b_city", "b_state", "b_age", "b_gender", "b_nccs", "b_device"]


def _map_literal(pairs: list[tuple[str, str | None]]) -> Column | None:
    if not pairs:
        return None
    return F.map_from_arrays(F.array(*[F.lit(k) for k, _ in pairs]),
                             F.array(*[F.lit(v).cast("string") for _, v in pairs]))


def bucket_expressions(config_rows: list[dict]) -> dict[str, tuple[Column, Column]]:
    """Per bucket column: (bucket expression, drop flag) built from the configuration rows.

    Map attributes take the mapped bucket (a null bucket drops the row), accepted values map to
    themselves, anything else the default. Identity attributes keep accepted values. Tag
    attributes look up the first tag of the sorted cohort key found in the value map. A disabled
    attribute maps everything to its default.
    """
    by_type = {r["tag_type"]: r for r in config_rows}
    out = {}
    parts = F.split(F.col("cohort"), r"\|")
    for tag, col in {**TAG_ATTRIBUTES, **COLUMN_ATTRIBUTES}.items():
        r = by_type.get(tag)
        if r is None:
            out[f"b_{col}"] = (F.lit(""), F.lit(False))
            continue
        default = F.lit(r["default_value"])
        if not r["enabled"]:
            out[f"b_{col}"] = (default, F.lit(False))
            continue
        pairs = [(m["value"], m["bucket"]) for m in (r["value_map"] or []) if m["value"] is not None]
        accepted = list(r["acceptable_values"] or [])
        mapping = _map_literal(pairs) if r["meta_type"] == "map" else None
        keys = [k for k, _ in pairs]
        if tag in TAG_ATTRIBUTES:
            value = F.get(F.filter(parts, lambda t: t.isin(*keys)), 0) if keys else F.lit(None).cast("string")
        else:
            value = F.col(col)
        if mapping is not None:
            in_map = F.coalesce(value.isin(*keys), F.lit(False)) if keys else F.lit(False)
            mapped = F.element_at(mapping, value)
            ok_accept = F.coalesce(value.isin(*accepted), F.lit(False)) if accepted else F.lit(False)
            bucket = F.when(in_map, mapped).when(ok_accept, value).otherwise(default)
            drop = in_map & mapped.isNull()
        else:
            ok = (F.coalesce(value.isin(*accepted), F.lit(False)) if accepted else value.isNotNull())
            bucket = F.when(ok, value).otherwise(default)
            drop = F.lit(False)
        out[f"b_{col}"] = (bucket, F.coalesce(drop, F.lit(False)))
    return out


def rollup_to_buckets(facts: DataFrame, config_rows: list[dict]) -> DataFrame:
    """Add bucket columns to each cohort row; rows mapped to a null bucket are dropped."""
    exprs = bucket_expressions(config_rows)
    drop = F.lit(False)
    out = facts
    for name, (bucket, d) in exprs.items():
        out = out.withColumn(name, bucket)
        drop = drop | d
    return out.withColumn("_drop", drop).where(~F.col("_drop")).drop("_drop")


def classify_rank(position: Column, n: Column) -> Column:
    rank = position / n
    return (F.when(rank <= SUPER_DENSE_SHARE, F.lit("super_dense"))
            .when(rank <= SUPER_DENSE_SHARE + DENSE_WIDTH, F.lit("dense")).otherwise(F.lit("sparse")))


def classify_density(cohorts: DataFrame, config_rows: list[dict],
                     keys=("language", "platform", "city", "state", "cohort")) -> DataFrame:
    """Density class per cohort tuple from its bucket's rank by reach.

    Buckets are ordered by reach (descending) then the bucket tuple, and ranked with a
    range-partitioned global row number; the class is joined back to the member cohorts.
    """
    keys = list(keys)
    mapped = rollup_to_buckets(cohorts, config_rows)
    buckets = mapped.groupBy(*BUCKET_COLUMNS).agg(F.sum("reach").alias("_breach"))
    order = [F.col("_breach").desc()] + [F.col(c).asc() for c in BUCKET_COLUMNS]
    ranked = global_rank_and_running_sum(buckets, order, position="_pos")
    ranked = attach_totals(ranked, buckets.agg(F.count(F.lit(1)).alias("_n")))
    classes = ranked.select(*BUCKET_COLUMNS, classify_rank(F.col("_pos"), F.col("_n")).alias("density"))
    return mapped.join(classes, [mapped[c].eqNullSafe(classes[c]) for c in BUCKET_COLUMNS]).select(
        *[mapped[k] for k in keys], mapped["reach"], "density")


def prefixed_tags(classes: DataFrame, config_rows: list[dict]) -> DataFrame:
    """Classes with each bucket rendered as its attribute's prefixed tag, e.g. 'A_18T30'."""
    by_col = {v: k for k, v in {**TAG_ATTRIBUTES, **COLUMN_ATTRIBUTES}.items()}
    prefixes = {r["tag_type"]: r["prefix"] for r in config_rows}
    cols = []
    for b in BUCKET_COLUMNS:
        p = prefixes.get(by_col[b[2:]], "")
        cols.append(F.concat(F.lit(p), F.col(b)).alias(b[2:] + "_tag"))
    return classes.select("*", *cols)


def density_drift(current: DataFrame, baseline: DataFrame,
                  keys=("language", "platform", "city", "state", "cohort")) -> DataFrame:
    """Reach share of cohorts that are new, gone, kept or reclassified against a baseline."""
    keys = list(keys)
    c = current.select(*keys, F.col("reach").alias("_cr"), F.col("density").alias("current_density"))
    b = baseline.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col("reach").alias("_br"),
                        F.col("density").alias("baseline_density"))
    cond = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]
    j = c.join(b, cond, "full")
    in_c = F.col("current_density").isNotNull()
    in_b = F.col("baseline_density").isNotNull()
    status = (F.when(in_c & ~in_b, F.lit("new")).when(in_b & ~in_c, F.lit("gone"))
              .when(F.col("current_density") == F.col("baseline_density"), F.lit("kept")).otherwise(F.lit("changed")))
    weight = F.when(status == "new", F.col("_cr")).otherwise(F.col("_br"))
    per = j.select(status.alias("status"), "baseline_density", "current_density", weight.alias("_w")).groupBy(
        "status", "baseline_density", "current_density").agg(F.count(F.lit(1)).alias("cohorts"), F.sum("_w").alias("_w"))
    total = baseline.agg(F.sum("reach").alias("_t"))
    return attach_totals(per, total).select(
        "status", "baseline_density", "current_density", "cohorts",
        F.try_divide(F.col("_w").cast("double"), F.col("_t")).alias("reach_share"))


def density_backtest(daily: DataFrame, window_days: int = 7,
                     keys=("language", "platform", "city", "state", "cohort")) -> DataFrame:
    """Classify cohorts each day on the mean reach of the previous days and compare with the day's class.

    Returns confusion counts by cohorts and by reach per (day, predicted, actual). The day-pair
    table (target day, past day) is calendar-sized, so trailing means are an equi join.
    """
    keys = list(keys)
    days = daily.select("cd").distinct()
    idx = days.withColumn("_i", F.row_number().over(Window.orderBy("cd")))
    pairs = (idx.alias("t").join(idx.alias("p"), (F.col("p._i") < F.col("t._i")) & (F.col("p._i") >= F.col("t._i") - window_days))
             .select(F.col("t.cd").alias("target"), F.col("p.cd").alias("cd"), F.col("t._i").alias("_ti")))
    full = pairs.groupBy("target").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") == window_days)
    past = (daily.join(pairs, "cd").join(full, "target")
            .groupBy("target", *keys).agg((F.sum("reach") / F.lit(window_days)).alias("_pred_reach")))
    actual = daily.join(full.withColumnRenamed("target", "cd"), "cd").groupBy(
        F.col("cd").alias("target"), *keys).agg(F.sum("reach").alias("_true_reach"))

    def classes(df, measure, name):
        ranked = rank_within(df, ["target"], [F.desc(measure), *[F.col(k).asc() for k in keys]], "_pos", "_n")
        return ranked.withColumn(name, classify_rank(F.col("_pos"), F.col("_n"))).drop("_pos", "_n")

    p = classes(past, "_pred_reach", "predicted")
    a = classes(actual, "_true_reach", "actual")
    j = a.join(p, [a[k].eqNullSafe(p[k]) for k in keys] + [a["target"] == p["target"]], "left").select(
        a["target"].alias("day"), F.coalesce(p["predicted"], F.lit("unclassified")).alias("predicted"),
        a["actual"], a["_true_reach"].alias("reach"))
    return j.groupBy("day", "predicted", "actual").agg(F.count(F.lit(1)).alias("cohorts"),
                                                        F.sum("reach").alias("reach"))
