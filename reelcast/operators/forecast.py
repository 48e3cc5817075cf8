"""Forecast formulas: match inventory, scenarios, tier splits, similar matches, rules and adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .features import feature_elements, feature_vocabulary, vocabulary_info
from .measures import trunc6


def match_inventory(matches: DataFrame, retention: float = 1.0) -> DataFrame:
    """Mid-roll inventory, reach and pre-roll sessions per match, with per-tournament totals.

    Watch time per viewer and match length must share a unit. Free viewers of ad-funded matches
    use the paid session rate.
    """
    fv = F.col("free_actives") * F.col("free_rate")
    sv = F.col("sub_actives") * F.col("sub_rate")
    conc = (fv * F.col("free_wt") + sv * F.col("sub_wt")) / F.col("match_length")
    s_free = F.when(F.col("ad_funded"), F.col("sub_sessions")).otherwise(F.col("free_sessions"))
    per = matches.select(
        "tournament", "content_id",
        trunc6(conc * F.lit(retention) * F.col("break_seconds") / 10).alias("inventory"),
        trunc6((fv + sv) * F.lit(retention)).alias("reach"),
        trunc6(fv * s_free + sv * F.col("sub_sessions")).alias("preroll"))
    tot = per.groupBy("tournament").agg(F.sum("inventory").alias("inventory"), F.sum("reach").alias("reach"),
                                        F.sum("preroll").alias("preroll"))
    return per.unionByName(tot.select("tournament", F.lit(None).cast("string").alias("content_id"),
                                      "inventory", "reach", "preroll"))


def forecast_scenarios(matches: DataFrame, scenarios: DataFrame, retention: float = 1.0) -> DataFrame:
    """Every match under every scenario (null fields keep the match's own value)."""
    sc = scenarios.select("scenario", F.col("match_length").alias("_ml"), F.col("break_seconds").alias("_bs"),
                          F.col("ad_funded").alias("_af"))
    # Scenario tables are short hand-written lists, so each match meets each scenario.
    crossed = matches.withColumn("_j", F.lit(1)).join(F.broadcast(sc.withColumn("_j", F.lit(1))), "_j").drop("_j")
    applied = (crossed.withColumn("match_length", F.coalesce("_ml", "match_length"))
               .withColumn("break_seconds", F.coalesce("_bs", "break_seconds"))
               .withColumn("ad_funded", F.coalesce("_af", "ad_funded")))
    per = match_inventory(applied.withColumn("tournament", F.col("scenario")), retention)
    return per.where(F.col("content_id").isNotNull()).select(
        F.col("tournament").alias("scenario"), "content_id", "inventory", "reach", "preroll")


def split_by_tier(df: DataFrame) -> DataFrame:
    """Inventory by tier watch-time share and reach by tier viewer share, truncated."""
    fw = F.col("free_viewers") * F.col("free_wt")
    sw = F.col("sub_viewers") * F.col("sub_wt")
    wt_tot = fw + sw
    v_tot = F.col("free_viewers") + F.col("sub_viewers")
    free_wt_share = F.coalesce(F.try_divide(fw, F.when(wt_tot != 0, wt_tot)), F.lit(0.0))
    paid_wt_share = F.coalesce(F.try_divide(sw, F.when(wt_tot != 0, wt_tot)), F.lit(0.0))
    free_v_share = F.coalesce(F.try_divide(F.col("free_viewers"), F.when(v_tot != 0, v_tot)), F.lit(0.0))
    paid_v_share = F.coalesce(F.try_divide(F.col("sub_viewers"), F.when(v_tot != 0, v_tot)), F.lit(0.0))
    free = df.select("content_id", F.lit("free").alias("tier"), trunc6(F.col("inventory") * free_wt_share).alias("inventory"),
                     trunc6(F.col("reach") * free_v_share).alias("reach"))
    paid = df.select("content_id", F.lit("paid").alias("tier"), trunc6(F.col("inventory") * paid_wt_share).alias("inventory"),
                     trunc6(F.col("reach") * paid_v_share).alias("reach"))
    return free.unionByName(paid)


def correct_bias(past: DataFrame, new: DataFrame) -> DataFrame:
    """Add the mean past residual (actual - predicted) of the row's tier to each new prediction."""
    res = (past.where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
           .groupBy("tier").agg(F.avg(F.col("actual") - F.col("predicted")).alias("residual")))
    return new.join(res, "tier", "left").select(
        "content_id", "tier", "predicted", F.coalesce("residual", F.lit(0.0)).alias("residual"),
        (F.col("predicted") + F.coalesce("residual", F.lit(0.0))).alias("corrected"))


def blend_segments(df: DataFrame, wa: float = 0.75) -> DataFrame:
    wb = 1 - wa
    tot = F.col("segment_count_a") + F.col("segment_count_b")
    return df.select(
        "content_id", (F.lit(wa) * F.col("a") + F.lit(wb) * F.col("b")).alias("mixed"),
        ((F.col("blend") - F.lit(wa) * F.col("a")) / F.lit(wb)).alias("recovered_b"),
        F.try_divide(F.col("segment_count_a").cast("double"), F.when(tot != 0, tot)).alias("weight_a"))


def extrapolate_base(series: DataFrame, a: str, b: str, targets: list[str],
                     measures=("vv", "sub_vv", "free_vv")) -> DataFrame:
    """Base at each target date along the slope between two anchor dates; empty if an anchor is missing."""
    anchors = series.where(F.col("ds").isin(F.lit(a).cast("date"), F.lit(b).cast("date")))
    spark = series.sparkSession
    tgt = spark.createDataFrame([(t,) for t in targets], "t string").select(F.to_date("t").alias("ds"))
    days_ab = F.datediff(F.lit(b).cast("date"), F.lit(a).cast("date"))
    rows = []
    for m in measures:
        va = F.max(F.when(F.col("ds") == F.lit(a).cast("date"), F.col(m)))
        vb = F.max(F.when(F.col("ds") == F.lit(b).cast("date"), F.col(m)))
        rows.append(anchors.agg(va.cast("double").alias("va"), vb.cast("double").alias("vb"),
                                F.count(F.lit(1)).alias("_n")).withColumn("measure", F.lit(m)))
    an = rows[0]
    for r in rows[1:]:
        an = an.unionByName(r)
    an = an.where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    slope = (F.col("vb") - F.col("va")) / days_ab
    return tgt.withColumn("_j", F.lit(1)).join(an.withColumn("_j", F.lit(1)), "_j").select(
        "ds", "measure", (F.col("vb") + F.datediff("ds", F.lit(b).cast("date")) * slope).alias("base"))


def similar_match_forecast(targets: DataFrame, history: DataFrame, labels: list[str], k: int = 5,
                           features=None) -> DataFrame:
    """Similarity-weighted mean label over each target's k most similar past matches.

    Similarity is the mean over features of the cosine of count vectors. Only pairs that share a
    feature value can have non-zero similarity, so candidates come from an equi join on
    (feature, value) rather than from all pairs; pairs with zero similarity add nothing to a
    weighted mean. A yes-or-no feature is one number, 1 for yes: two matches that both say no share
    nothing in it.
    """
    from ..sources.tables import MATCH_FEATURES
    features = features or MATCH_FEATURES
    vocab = feature_vocabulary(history, features)
    nf = len(features)
    binary = F.broadcast(vocabulary_info(vocab).select("feature", "binary"))

    def counts(df, id_col):
        el = feature_elements(df, features, "content_id").where(F.col("value").isNotNull())
        known = el.join(vocab, ["feature", "value"], "left").withColumn(
            "value", F.when(F.col("idx").isNull(), F.lit("<unk>")).otherwise(F.col("value")))
        counted = known.join(binary, "feature").where(~F.col("binary") | (F.col("value") == "1"))
        return counted.groupBy(F.col("content_id").alias(id_col), "feature", "value").agg(
            F.when(F.any_value("binary"), F.lit(1)).otherwise(F.count(F.lit(1))).alias("c"))

    tc = counts(targets, "target")
    hc = counts(history, "past")
    tn = tc.groupBy("target", "feature").agg(F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("tn"))
    hn = hc.groupBy("past", "feature").agg(F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("hn"))
    dots = (tc.withColumnRenamed("c", "tc").join(hc.withColumnRenamed("c", "hc"), ["feature", "value"])
            .groupBy("target", "past", "feature").agg(F.sum(F.col("tc") * F.col("hc")).alias("dot")))
    cos = dots.join(tn, ["target", "feature"]).join(hn, ["past", "feature"]).select(
        "target", "past", (F.col("dot") / (F.col("tn") * F.col("hn"))).alias("cos"))
    sim = cos.groupBy("target", "past").agg((F.sum("cos") / nf).alias("sim"))
    w = Window.partitionBy("target").orderBy(F.desc("sim"), F.asc("past"))
    top = sim.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    lab = history.select(F.col("content_id").alias("past"),
                         F.explode(F.array(*[F.struct(F.lit(l).alias("label"), F.col(l).cast("double").alias("y"))
                                             for l in labels])).alias("ly")).select("past", "ly.label", "ly.y")
    j = top.join(lab, "past").where(F.col("y").isNotNull() & (F.col("y") >= 0))
    agg = j.groupBy("target", "label").agg(F.sum(F.col("sim") * F.col("y")).alias("_n"), F.sum("sim").alias("_d"))
    all_pairs = targets.select(F.col("content_id").alias("target")).distinct().withColumn("_j", F.lit(1)).join(
        F.broadcast(targets.sparkSession.createDataFrame([(l,) for l in labels], "label string").withColumn("_j", F.lit(1))),
        "_j").drop("_j")
    return all_pairs.join(agg, ["target", "label"], "left").select(
        "target", "label", F.when(F.coalesce(F.col("_d"), F.lit(0.0)) > 0, F.col("_n") / F.col("_d"))
        .otherwise(F.lit(0.0)).alias("forecast"))


def fallback_mean_forecast(targets: DataFrame, history: DataFrame, labels: list[str], home_boost: float = 0.1,
                           time_boost: float = 1.5) -> DataFrame:
    """Rule-based forecasts from group means of past matches (knockout, fixture, home team, group)."""
    def stage_is(col, names):
        return F.coalesce(F.exists(col, lambda x: x.isin(*names)), F.lit(False))

    lab = history.select(
        F.array_sort(F.transform("teams", lambda t: F.lower(F.trim(t)))).alias("fixture"),
        stage_is(F.col("match_stage"), ["knockout", "final"]).alias("ko"),
        stage_is(F.col("match_stage"), ["group"]).alias("grp"),
        F.coalesce(F.array_contains("if_contain_home_team", "1"), F.lit(False)).alias("home"),
        F.explode(F.array(*[F.struct(F.lit(l).alias("label"), F.col(l).cast("double").alias("y")) for l in labels])).alias("ly"),
    ).select("fixture", "ko", "grp", "home", "ly.label", "ly.y").where(F.col("y").isNotNull() & (F.col("y") >= 0))
    ko_mean = lab.where("ko").groupBy("label").agg(F.avg("y").alias("m_ko"))
    fx_mean = lab.groupBy("label", "fixture").agg(F.avg("y").alias("m_fx"))
    home_mean = lab.where("home").groupBy("label").agg(F.avg("y").alias("m_home"))
    grp_mean = lab.where("grp").groupBy("label").agg(F.avg("y").alias("m_grp"))
    lbl = targets.sparkSession.createDataFrame([(l,) for l in labels], "label string")
    t = targets.select(
        F.col("content_id").alias("target"),
        F.array_sort(F.transform("teams", lambda x: F.lower(F.trim(x)))).alias("fixture"),
        stage_is(F.col("match_stage"), ["knockout", "final"]).alias("ko"),
        F.coalesce(F.array_contains("if_contain_home_team", "1"), F.lit(False)).alias("home"))
    tl = t.withColumn("_j", F.lit(1)).join(F.broadcast(lbl.withColumn("_j", F.lit(1))), "_j").drop("_j")
    j = (tl.join(ko_mean, "label", "left").join(fx_mean, ["label", "fixture"], "left")
         .join(home_mean, "label", "left").join(grp_mean, "label", "left"))
    rule = (F.when(F.col("ko") & F.col("m_ko").isNotNull(), F.lit("knockout"))
            .when(F.col("m_fx").isNotNull(), F.lit("fixture"))
            .when(F.col("home") & F.col("m_home").isNotNull(), F.lit("home_team"))
            .when(F.col("m_grp").isNotNull(), F.lit("group")))
    value = (F.when(rule == "knockout", F.col("m_ko")).when(rule == "fixture", F.col("m_fx"))
             .when(rule == "home_team", F.col("m_home")).when(rule == "group", F.col("m_grp")))
    boosted = (F.when(F.col("home") & F.col("ko") & F.col("label").endswith("_rate"), F.least(value + home_boost, F.lit(1.0)))
               .when(F.col("home") & F.col("ko") & F.col("label").startswith("watch_time"), value * time_boost)
               .otherwise(value))
    return j.select("target", "label", boosted.alias("forecast"), rule.alias("rule"))


def forecast_change_alerts(previous: DataFrame, new: DataFrame, lo: float = 0.5, hi: float = 2.0) -> DataFrame:
    j = previous.select("content_id", F.col("inventory").cast("double").alias("previous")).join(
        new.select("content_id", F.col("inventory").cast("double").alias("new")), "content_id")
    r = j.where(F.col("previous") > 0).withColumn("ratio", F.col("new") / F.col("previous"))
    return r.where((F.col("ratio") > hi) | (F.col("ratio") < lo))


def forecast_scorecard(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Actuals beside each forecast source in millions (half up, one decimal), with uplift factors."""
    a = actuals.select("content_id", F.col("inventory").alias("_ai"), F.col("reach").alias("_ar"))
    f = forecasts.join(a.select("content_id"), "content_id", "left_semi")
    rows = (a.select("content_id", F.lit("actual").alias("source"), F.col("_ai").alias("inventory"),
                     F.col("_ar").alias("reach"))
            .unionByName(f.select("content_id", "source", "inventory", "reach")))
    j = rows.join(a, "content_id")
    uplift = F.when(F.col("source") == "actual", F.lit(1.0)).otherwise(
        F.try_divide(F.col("inventory").cast("double"), F.when(F.col("_ai") != 0, F.col("_ai").cast("double"))))
    return j.select("content_id", "source",
                    F.round(F.col("inventory").cast("decimal(38,6)") / 1000000, 1).cast("double").alias("inventory_m"),
                    F.round(F.col("reach").cast("decimal(38,6)") / 1000000, 1).cast("double").alias("reach_m"),
                    uplift.alias("uplift"))


def forecast_errors(df: DataFrame) -> DataFrame:
    """Bias, MAPE, error of the total and weighted absolute error per group."""
    d = df.where(F.col("actual").isNotNull() & F.col("forecast").isNotNull())
    nz = F.col("actual") != 0
    err = F.col("forecast") - F.col("actual")
    agg = d.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(nz, err / F.col("actual"))).alias("bias"),
        F.avg(F.when(nz, F.abs(err) / F.abs(F.col("actual")))).alias("mape"),
        F.sum("forecast").alias("_sf"), F.sum("actual").alias("_sa"),
        F.sum(F.abs(err)).alias("_se"), F.sum(F.abs(F.col("actual"))).alias("_sabs"))
    return agg.select("group", "n", "bias", "mape",
                      F.try_divide(F.col("_sf") - F.col("_sa"), F.when(F.col("_sa") != 0, F.col("_sa"))).alias("total_error"),
                      F.try_divide(F.col("_se"), F.when(F.col("_sabs") != 0, F.col("_sabs"))).alias("wape"))


def compare_distributions(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cosine, largest and summed absolute share difference per group; missing cohorts count 0."""
    def shares(df, name):
        tot = df.groupBy("group").agg(F.sum("value").alias("_t"))
        per = df.groupBy("group", "cohort").agg(F.sum("value").alias("_v"))
        return per.join(tot, "group").select("group", "cohort", F.try_divide(F.col("_v"), F.when(F.col("_t") != 0, F.col("_t"))).alias(name))

    x = shares(a, "sa").alias("x")
    y = shares(b, "sb").withColumnRenamed("group", "_g").withColumnRenamed("cohort", "_c")
    j = x.join(y, F.col("group").eqNullSafe(F.col("_g")) & F.col("cohort").eqNullSafe(F.col("_c")), "full").select(
        F.when(F.col("sa").isNotNull(), F.col("group")).otherwise(F.col("_g")).alias("group"), "sa", "sb")
    sa = F.coalesce("sa", F.lit(0.0))
    sb = F.coalesce("sb", F.lit(0.0))
    agg = j.groupBy("group").agg(F.sum(sa * sb).alias("_dot"), F.sqrt(F.sum(sa * sa)).alias("_na"),
                                 F.sqrt(F.sum(sb * sb)).alias("_nb"), F.max(F.abs(sa - sb)).alias("max_diff"),
                                 F.sum(F.abs(sa - sb)).alias("sum_diff"), F.count(F.lit(1)).alias("cohorts"))
    return agg.select("group", F.when((F.col("_na") > 0) & (F.col("_nb") > 0), F.col("_dot") / (F.col("_na") * F.col("_nb")))
                      .alias("cosine"), "max_diff", "sum_diff", "cohorts")


def inventory_consensus(estimates: DataFrame) -> DataFrame:
    """One inventory per match from several break-list estimates, and one per tournament.

    Per content: truncated mean of its strictly positive estimates. Per tournament: the largest,
    over sources, of the source's summed positive estimates, truncated.
    """
    pos = estimates.where(F.col("inventory").isNotNull() & (F.col("inventory") > 0))
    per_content = estimates.select("content_id").distinct().join(
        pos.groupBy("content_id").agg(F.avg("inventory").alias("_m"), F.count(F.lit(1)).alias("sources")),
        "content_id", "left")
    content = per_content.select(F.lit("content").alias("level"), F.col("content_id").alias("id"),
                                 trunc6(F.col("_m")).alias("consensus"), F.coalesce("sources", F.lit(0)).cast("bigint").alias("sources"))
    per_source = pos.groupBy("tournament", "source").agg(F.sum("inventory").alias("_s"))
    tour = estimates.select("tournament").distinct().join(
        per_source.groupBy("tournament").agg(F.max("_s").alias("_mx"), F.count(F.lit(1)).alias("sources")), "tournament", "left")
    t = tour.select(F.lit("tournament").alias("level"), F.col("tournament").alias("id"), trunc6(F.col("_mx")).alias("consensus"),
                    F.coalesce("sources", F.lit(0)).cast("bigint").alias("sources"))
    return content.unionByName(t)


def similar_tournament(targets: DataFrame, history: DataFrame) -> DataFrame:
    """For each target, the past tournament sharing the longest leading run of format, funding, type and name.

    A score of at least one needs an equal format, so candidates come from an equi join on format;
    targets without one score 0 and get null.
    """
    past = history.select("tournament", F.get("match_type", 0).alias("format"), F.get("vod_type", 0).alias("funding"),
                          F.get("tournament_type", 0).alias("type")).distinct()
    t = targets.select("target", "format", "funding", "type", "name")
    score = (F.when(F.col("_pf").isNull(), F.lit(0))
             .when(~F.coalesce(F.col("funding") == F.col("p_funding"), F.lit(False)), F.lit(1))
             .when(~F.coalesce(F.col("type") == F.col("p_type"), F.lit(False)), F.lit(2))
             .when(~F.coalesce(F.col("name") == F.col("tournament"), F.lit(False)), F.lit(3))
             .otherwise(F.lit(4)))
    j = (t.join(past.select("tournament", F.col("format").alias("_pf"), F.col("funding").alias("p_funding"),
                            F.col("type").alias("p_type")), F.col("format") == F.col("_pf"), "left")
         .withColumn("score", score))
    best = j.groupBy("target").agg(F.min_by(F.struct("tournament", "score"), F.struct(
        -F.col("score"), F.col("tournament"), F.col("_pf"), F.col("p_funding"), F.col("p_type"))).alias("b"))
    return best.select("target", F.when(F.col("b.score") > 0, F.col("b.tournament")).alias("tournament"),
                       F.col("b.score").cast("int").alias("score"))
