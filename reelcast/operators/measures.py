"""Inventory labels and measurement checks built on the overlap join and cohort keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import md5_prefix_int
from ..functions.segments import decode_cohort, segment_tags, serving_tag_pairs
from ..functions.text import canon_language, is_free_account_type, is_paid, norm, view_language
from ..functions.times import local_date_of_ts
from ..functions.windows import attach_totals, global_rank_and_running_sum
from .audience import capped_watch_time
from .cohorts import with_cohort
from .watch import clean_watch_events


def trunc6(x):
    """Truncate toward zero after rounding to 6 places, so float noise cannot flip an integer."""
    return F.round(x, 6).cast("bigint")


def content_inventory(pairs: DataFrame, matches: DataFrame, scale: float = 4.0) -> DataFrame:
    """Mid-roll inventory in 10-second slots and reach per content and per tournament."""
    per_content = pairs.groupBy("content_id").agg(
        trunc6(F.sum("ad_time") / 10 * scale).alias("inventory"),
        (F.countDistinct("dw_d_id") * F.lit(int(scale))).cast("bigint").alias("reach"))
    t = matches.select("content_id", "tournament_id").distinct()
    per_t = pairs.join(t, "content_id").groupBy("tournament_id").agg(
        trunc6(F.sum("ad_time") / 10 * scale).alias("inventory"),
        (F.countDistinct("dw_d_id") * F.lit(int(scale))).cast("bigint").alias("reach"))
    return (per_content.select(F.lit("content").alias("level"), F.col("content_id").alias("id"), "inventory", "reach")
            .unionByName(per_t.select(F.lit("tournament").alias("level"), F.col("tournament_id").alias("id"),
                                      "inventory", "reach")))


def match_labels(watch: DataFrame, pairs: DataFrame, ad_events: DataFrame, matches: DataFrame,
                 scale: float = 4.0) -> DataFrame:
    """Audience, watch-time and inventory labels per finished live match."""
    m = (matches.select("content_id", local_date_of_ts(F.col("start_time")).alias("day"))
         .dropDuplicates(["content_id"]))
    w = (watch.where(F.col("dw_p_id").isNotNull())
         .select("dw_p_id", "content_id", F.to_date("cd").alias("day"),
                 F.when(is_paid("subscription_status"), F.lit("paid")).otherwise(F.lit("free")).alias("tier"),
                 capped_watch_time().alias("wt")))
    with_rows = m.join(watch.select("content_id").distinct(), "content_id", "left_semi")
    totals = (w.join(with_rows.select("day").distinct(), "day").groupBy("day").agg(
        F.countDistinct(F.when(F.col("tier") == "free", F.col("dw_p_id"))).alias("total_frees_number"),
        F.countDistinct(F.when(F.col("tier") == "paid", F.col("dw_p_id"))).alias("total_subscribers_number")))
    active = (w.join(with_rows, ["content_id", "day"]).groupBy("content_id").agg(
        F.countDistinct(F.when(F.col("tier") == "free", F.col("dw_p_id"))).alias("match_active_free_num"),
        F.countDistinct(F.when(F.col("tier") == "paid", F.col("dw_p_id"))).alias("match_active_sub_num"),
        F.sum(F.when(F.col("tier") == "free", F.col("wt"))).alias("_free_wt"),
        F.sum(F.when(F.col("tier") == "paid", F.col("wt"))).alias("_paid_wt")))
    inv = pairs.groupBy("content_id").agg(
        trunc6(F.sum("ad_time") * scale / 10).alias("total_inventory"),
        (F.countDistinct("dw_d_id") * F.lit(int(scale))).cast("bigint").alias("total_reach"))
    pre = (ad_events.where(F.upper("ad_placement") == "PREROLL")
           .groupBy("content_id").agg(
               F.count_if(is_free_account_type("user_account_type")).alias("_pre_free"),
               F.count_if(~is_free_account_type("user_account_type")).alias("_pre_paid")))
    out = (with_rows.join(totals, "day", "left").join(active, "content_id", "left")
           .join(inv, "content_id", "left").join(pre, "content_id", "left")
           .na.fill(0, ["total_frees_number", "total_subscribers_number", "match_active_free_num",
                        "match_active_sub_num", "total_inventory", "total_reach", "_pre_free", "_pre_paid"]))

    def ratio(a, b):
        return F.try_divide(F.col(a).cast("double"), F.when(F.col(b) != 0, F.col(b)))

    return out.select(
        "content_id", F.col("day").alias("date"),
        F.col("total_frees_number").cast("bigint"), F.col("total_subscribers_number").cast("bigint"),
        F.col("match_active_free_num").cast("bigint"), F.col("match_active_sub_num").cast("bigint"),
        ratio("match_active_free_num", "total_frees_number").alias("frees_watching_match_rate"),
        ratio("match_active_sub_num", "total_subscribers_number").alias("subscribers_watching_match_rate"),
        F.try_divide(F.coalesce("_free_wt", F.lit(0.0)), F.when(F.col("match_active_free_num") != 0, F.col("match_active_free_num")))
        .alias("watch_time_per_free_per_match"),
        F.try_divide(F.coalesce("_paid_wt", F.lit(0.0)), F.when(F.col("match_active_sub_num") != 0, F.col("match_active_sub_num")))
        .alias("watch_time_per_subscriber_per_match"),
        F.col("total_inventory").cast("bigint"), F.col("total_reach").cast("bigint"),
        ratio("_pre_free", "match_active_free_num").alias("preroll_free_sessions"),
        ratio("_pre_paid", "match_active_sub_num").alias("preroll_sub_sessions"))


def concurrency_inventory(breaks: DataFrame, concurrency: DataFrame) -> DataFrame:
    """Inventory per content from concurrent users in each break's start minute times its length / 10."""
    b = (breaks.groupBy("content_id", "language", "break_id")
         .agg(F.min("break_start").alias("break_start"), F.min("break_end").alias("break_end"))
         .withColumn("minute", F.timestamp_seconds(F.floor(F.col("break_start") / 60) * 60)))
    users = (concurrency.select("content_id", F.lower(F.trim("content_language")).alias("language"),
                                F.col("time").alias("minute"), F.col("no_user").try_cast("double").alias("u"))
             .groupBy("content_id", "language", "minute").agg(F.sum("u").alias("users")))
    per_break = b.join(users, ["content_id", "language", "minute"], "left").withColumn(
        "inv", F.coalesce(F.col("users"), F.lit(0.0)) * (F.col("break_end") - F.col("break_start")) / 10)
    return per_break.groupBy("content_id").agg(F.sum("inv").cast("double").alias("inventory"),
                                               F.count(F.lit(1)).alias("breaks"))


def source_coverage(events: DataFrame, ad_events: DataFrame) -> DataFrame:
    """Per day: rows and devices lacking segments, how many the ad-event source could fill, and absent devices."""
    tags = segment_tags("user_segments")
    w = events.select("cd", "dw_d_id", (tags.isNull() | (F.size(tags) == 0)).alias("empty"))
    ad_dev = (ad_events.where(F.col("dw_d_id").isNotNull())
              .groupBy("cd", "dw_d_id").agg(
                  F.max(F.col("user_segment").isNotNull() & (F.col("user_segment") != "")).alias("_has_seg")))
    per_dev = (w.where(F.col("dw_d_id").isNotNull()).groupBy("cd", "dw_d_id").agg(F.max("empty").alias("_empty"))
               .join(ad_dev, ["cd", "dw_d_id"], "left"))
    dev_stats = per_dev.groupBy("cd").agg(
        F.count_if("_empty").alias("empty_devices"),
        F.count_if(F.col("_empty") & F.coalesce("_has_seg", F.lit(False))).alias("fillable"),
        F.count_if(F.col("_has_seg").isNull()).alias("absent"))
    row_stats = w.groupBy("cd").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("dw_d_id").alias("devices"),
                                    F.count_if("empty").alias("empty_rows"))
    return row_stats.join(dev_stats, "cd", "left").na.fill(0, ["empty_devices", "fillable", "absent"]).select(
        "cd", "rows", "devices", "empty_rows", "empty_devices", "fillable", "absent")


def reach_overcount(events: DataFrame, matches: DataFrame, device_values: list[str]) -> DataFrame:
    """Summed cohort reach against true distinct reach per match, and match reach within its tournament."""
    m = matches.select("content_id", "tournament_id").distinct()
    valid = with_cohort(clean_watch_events(events).where("valid"), device_values).join(m, "content_id")
    true = valid.groupBy("content_id", "tournament_id").agg(F.countDistinct("dw_d_id").alias("true_reach"))
    per_group = valid.groupBy("content_id", "cohort", "cd").agg(F.countDistinct("dw_d_id").alias("r"))
    summed = per_group.groupBy("content_id").agg(F.sum("r").alias("cohort_reach_sum"))
    tour = valid.groupBy("tournament_id").agg(F.countDistinct("dw_d_id").alias("tournament_reach"))
    return (true.join(summed, "content_id").join(tour, "tournament_id").select(
        "content_id", "tournament_id", "true_reach", F.col("cohort_reach_sum").cast("bigint"),
        (F.col("cohort_reach_sum") / F.col("true_reach")).alias("overcount"), "tournament_reach",
        (F.col("true_reach") / F.col("tournament_reach")).alias("match_share")))


def canonical_languages(events: DataFrame) -> DataFrame:
    """Canonical language per distinct (device, language, audio language), unknowns split by device hash."""
    trip = events.select("dw_d_id", F.col("language").alias("raw_language"),
                         F.col("audio_language").alias("raw_audio_language")).distinct()
    first = canon_language("raw_language")
    lang = F.when(first == "unknown", canon_language("raw_audio_language")).otherwise(first)
    even = F.pmod(md5_prefix_int("dw_d_id"), F.lit(2)) == 0
    filled = (F.when(lang != "unknown", lang).when(F.col("dw_d_id").isNull(), F.lit("unknown"))
              .when(even, F.lit("hindi")).otherwise(F.lit("english")))
    return trip.select("dw_d_id", "raw_language", "raw_audio_language", filled.alias("language"))


def gender_agreement(events: DataFrame, ad_events: DataFrame, device_values: list[str]) -> DataFrame:
    """Devices per (gender from viewing segments, gender from ad events)."""
    keyed = with_cohort(events.where(F.col("dw_d_id").isNotNull()), device_values)
    g = decode_cohort(F.col("cohort"), device_values)["gender"]
    watch_g = (keyed.select("dw_d_id", F.when(g != "", g).alias("g")).groupBy("dw_d_id")
               .agg(F.coalesce(F.min("g"), F.lit("unknown")).alias("watch_gender")))
    first = F.lower(F.get(F.split(F.col("demo_gender"), ",", -1), 0))
    ad_g = (ad_events.where(F.col("dw_d_id").isNotNull())
            .select("dw_d_id", F.when(first == "m", F.lit("male")).when(first == "f", F.lit("female"))
                    .otherwise(F.lit("unknown")).alias("g"))
            .groupBy("dw_d_id", "g").agg(F.count(F.lit(1)).alias("c"))
            .groupBy("dw_d_id").agg(F.min_by("g", F.struct(-F.col("c"), F.col("g"))).alias("ad_gender")))
    return watch_g.join(ad_g, "dw_d_id").groupBy("watch_gender", "ad_gender").agg(F.count(F.lit(1)).alias("devices"))


def exact_quantiles(values: DataFrame, col: str, qs) -> DataFrame:
    """One row: per quantile q, the smallest value v with at least q of the non-null values <= v.

    Values are counted per distinct value and given a running count by a range-partitioned
    running sum, so no single task holds every value.
    """
    counts = values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    ranked = global_rank_and_running_sum(counts, [F.col(col).asc()], value="_c", running="_cum")
    ranked = attach_totals(ranked, counts.agg(F.sum("_c").alias("_n")))
    return ranked.agg(*[F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.col(col))).alias(f"p{int(q * 100)}")
                        for q in qs])


def profile_columns(tables: dict[str, DataFrame], numeric: list[tuple[str, str]], text: list[tuple[str, str]]) -> DataFrame:
    """Counts, nulls, moments, exact quantiles, cardinality and top value per column."""
    parts = []
    for t, c in numeric:
        df = tables[t].select(F.col(c).cast("double").alias("v"))
        base = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("v").isNull()).alias("nulls"),
                      F.countDistinct("v").alias("distinct"), F.avg("v").alias("mean"),
                      F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"), F.max("v").alias("max"))
        parts.append(attach_totals(base, exact_quantiles(df, "v", [0.5, 0.9])).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "rows", "nulls", "distinct", "mean", "stddev",
            "min", "max", "p50", "p90", F.lit(None).cast("string").alias("top_value"),
            F.lit(None).cast("double").alias("top_share")))
    for t, c in text:
        df = tables[t].select(F.col(c).alias("v"))
        base = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("v").isNull()).alias("nulls"),
                      F.countDistinct("v").alias("distinct"), F.count("v").alias("_nn"))
        top = (df.where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("c"))
               .agg(F.min_by(F.struct("v", "c"), F.struct(-F.col("c"), F.col("v"))).alias("t")))
        parts.append(attach_totals(base, top).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "rows", "nulls", "distinct",
            *[F.lit(None).cast("double").alias(x) for x in ["mean", "stddev", "min", "max", "p50", "p90"]],
            F.col("t.v").alias("top_value"), F.try_divide(F.col("t.c").cast("double"), F.col("_nn")).alias("top_share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tag_volatility(events: DataFrame, device_values: list[str]) -> DataFrame:
    """Histogram of distinct cohort keys per device, and row and latest-key shares per key."""
    keyed = (with_cohort(clean_watch_events(events).where("valid"), device_values)
             .where(F.col("cohort").isNotNull() & (F.col("cohort") != "")))
    per_dev = keyed.groupBy("dw_d_id").agg(
        F.countDistinct("cohort").alias("n"),
        F.max_by("cohort", F.struct("end_s", "cohort")).alias("latest"))
    hist = per_dev.groupBy("n").agg(F.count(F.lit(1)).alias("devices")).select(
        "n", F.lit(None).cast("string").alias("cohort"), "devices",
        F.lit(None).cast("double").alias("row_share"), F.lit(None).cast("double").alias("latest_share"))
    totals = attach_totals(keyed.agg(F.count(F.lit(1)).alias("_rows")), per_dev.agg(F.count(F.lit(1)).alias("_devs")))
    rows_by = keyed.groupBy("cohort").agg(F.count(F.lit(1)).alias("_r"))
    latest_by = per_dev.groupBy(F.col("latest").alias("cohort")).agg(F.count(F.lit(1)).alias("_l"))
    shares = (attach_totals(rows_by.join(latest_by, "cohort", "full"), totals).select(
        F.lit(None).cast("bigint").alias("n"), "cohort", F.lit(None).cast("bigint").alias("devices"),
        (F.coalesce("_r", F.lit(0)) / F.col("_rows")).alias("row_share"),
        (F.coalesce("_l", F.lit(0)) / F.col("_devs")).alias("latest_share")))
    return hist.unionByName(shares)


def tag_changes(events: DataFrame, device_values: list[str]) -> DataFrame:
    """Device days on which each audience tag was gained or lost since the device's previous day with a cohort key."""
    keyed = with_cohort(clean_watch_events(events).where("valid"), device_values).where("cohort is not null")
    daily = keyed.groupBy("dw_d_id", "cd").agg(F.max_by("cohort", F.struct("end_s", "cohort")).alias("cohort"))
    tags = F.filter(F.split("cohort", r"\|"), lambda t: t != "")
    before = F.lag("tags").over(Window.partitionBy("dw_d_id").orderBy("cd"))
    steps = daily.select("dw_d_id", "cd", tags.alias("tags")).withColumn("before", before).where("before is not null")

    def marked(a, b, sign):
        return F.transform(F.array_except(a, b), lambda t: F.struct(t.alias("tag"), F.lit(sign).alias("sign")))

    return (steps.select("dw_d_id", F.inline(F.concat(marked("tags", "before", 1), marked("before", "tags", -1))))
            .groupBy("tag").agg(F.count_if(F.col("sign") > 0).alias("added"), F.count_if(F.col("sign") < 0).alias("removed"),
                                F.count_distinct("dw_d_id").alias("devices")))


def concurrency_ad_time(concurrency: DataFrame, breaks: DataFrame, matches: DataFrame) -> DataFrame:
    """Ad viewing seconds per live content and serving tag, from samples that lie in at least one break.

    Breaks are cut into minutes, so a sample meets only breaks of its own minute.
    """
    lasting = breaks.where("break_end >= break_start").select(
        "content_id", "language", "break_start", "break_end",
        F.explode(F.sequence(F.floor(F.col("break_start") / 60), F.floor(F.col("break_end") / 60))).alias("minute"))
    samples = (concurrency.join(matches.select("content_id").distinct(), "content_id", "left_semi")
               .withColumn("users", F.trim("no_user").try_cast("double")).where("users is not null")
               .withColumn("language", norm("content_language")).withColumn("second", F.unix_micros("time") / 1e6)
               .withColumn("minute", F.floor(F.col("second") / 60)))
    inside = F.col("second").between(F.col("break_start"), F.col("break_end"))
    same = [samples[c] == lasting[c] for c in ("content_id", "language", "minute")]
    return (samples.join(lasting, [*same, inside], "left_semi").groupBy("content_id", "ssai_tag")
            .agg((60 * F.sum("users")).alias("ad_time"), F.count_distinct("time").alias("minutes")))


def attribute_shares(ad_time: DataFrame) -> DataFrame:
    """How a content's ad viewing time splits over the values of each attribute in the serving tags.

    ``ad_time`` has the seconds of each ``content_id`` and ``ssai_tag``. Attributes that have one value everywhere are left out.
    """
    pairs = (ad_time.select("content_id", "ad_time", F.inline(serving_tag_pairs("ssai_tag")))
             .groupBy("content_id", "attribute", "value").agg(F.sum("ad_time").alias("ad_time")))
    varied = pairs.groupBy("attribute").agg(F.min("value").alias("a"), F.max("value").alias("b")).where("a != b")
    whole = F.sum("ad_time").over(Window.partitionBy("content_id", "attribute"))
    return pairs.join(varied, "attribute", "left_semi").select(
        "content_id", "attribute", "value", "ad_time", F.try_divide(F.col("ad_time"), whole).alias("share"))


def break_gaps(events: DataFrame, breaks: DataFrame, matches: DataFrame) -> DataFrame:
    """Viewing of each live content by language, platform and country, and how many logged breaks serve it.

    An audience with none would be measured as having no ad inventory. A break for platform 'na' serves all platforms.
    """
    watched = F.when(F.col("watch_time") < 86400, F.col("watch_time")).otherwise(0.0)
    audiences = (events.join(matches.select("content_id").distinct(), "content_id", "left_semi")
                 .select("content_id", view_language().alias("language"), norm("platform").alias("platform"), norm("country").alias("country"),
                         watched.alias("watch_time"), "dw_d_id")
                 .groupBy("content_id", "language", "platform", "country")
                 .agg(F.sum("watch_time").alias("watch_time"), F.count_distinct("dw_d_id").alias("devices")))
    b = breaks.select("content_id", "language", "country", F.col("platform").alias("served"),
                      F.struct("playout_id", "break_start", "break_end").alias("slot")).distinct()
    served = F.coalesce((F.col("served") == F.col("platform")) | (F.col("served") == "na"), F.lit(False))  # only 'na' serves a null platform
    return (audiences.join(b, ["content_id", "language", "country"], "left")
            .groupBy("content_id", "language", "platform", "country")
            .agg(F.first("watch_time").alias("watch_time"), F.first("devices").alias("devices"), F.count_distinct(F.when(served, F.col("slot"))).alias("breaks")))
