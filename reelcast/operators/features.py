"""Match features: vocabularies, hot vectors, crossed indexes, augmentation and unseen values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import MATCH_FEATURES

UNKNOWN = "<unk>"


def feature_elements(df: DataFrame, features=MATCH_FEATURES, id_col: str = "content_id") -> DataFrame:
    """Long form (id, feature, value) of the array features; one row per element occurrence."""
    stacked = df.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("vals")) for f in features])).alias("kv"))
    return stacked.select(id_col, F.col("kv.feature").alias("feature"), F.explode("kv.vals").alias("value"))


def feature_vocabulary(history: DataFrame, features=MATCH_FEATURES) -> DataFrame:
    """Index per feature value: known values sorted from 1, '<unk>' reserved as 0."""
    values = (feature_elements(history, features).select("feature", "value")
              .where(F.col("value").isNotNull() & (F.col("value") != UNKNOWN)).distinct())
    indexed = values.withColumn("idx", F.row_number().over(Window.partitionBy("feature").orderBy("value")))
    unk = history.sparkSession.createDataFrame([(f, UNKNOWN, 0) for f in features], "feature string, value string, idx int")
    return indexed.select("feature", "value", F.col("idx").cast("int")).unionByName(unk)


def vocabulary_info(vocab: DataFrame) -> DataFrame:
    """Per feature: vocabulary size and whether it is binary ('<unk>' plus values among '0' and '1')."""
    return vocab.groupBy("feature").agg(
        F.count(F.lit(1)).alias("size"),
        (F.count_if((F.col("value") != UNKNOWN) & ~F.col("value").isin("0", "1")) == 0).alias("binary"))


def hot_encode(df: DataFrame, vocab: DataFrame, features=MATCH_FEATURES, id_col: str = "content_id") -> DataFrame:
    """Count-valued multi-hot vector per row and feature; unknown values count at index 0."""
    info = vocabulary_info(vocab).where(F.col("feature").isin(*features))
    ids = df.select(id_col).distinct()
    grid = ids.withColumn("_j", F.lit(1)).join(F.broadcast(info.withColumn("_j", F.lit(1))), "_j").drop("_j")
    el = feature_elements(df, features, id_col).where(F.col("value").isNotNull())
    idx = (el.join(vocab, ["feature", "value"], "left")
           .select(id_col, "feature", "value", F.coalesce("idx", F.lit(0)).alias("idx"))
           .groupBy(id_col, "feature").agg(F.collect_list("idx").alias("idxs"), F.collect_list("value").alias("vals")))
    j = grid.join(idx, [id_col, "feature"], "left")
    counts = F.transform(F.sequence(F.lit(0), F.col("size") - 1),
                         lambda i: F.size(F.filter(F.coalesce("idxs", F.array().cast("array<int>")), lambda x: x == i))
                         .cast("double"))
    has_one = F.array(F.when(F.array_contains(F.coalesce("vals", F.array().cast("array<string>")), "1"), F.lit(1.0))
                      .otherwise(F.lit(0.0)))
    return j.select(id_col, "feature", F.when(F.col("binary"), has_one).otherwise(counts).alias("vector"))


def assemble(hot: DataFrame, features=MATCH_FEATURES, id_col: str = "content_id") -> DataFrame:
    """One concatenated feature array per row, features in the fixed feature order."""
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    per = hot.select(id_col, F.struct(F.element_at(order, F.col("feature")).alias("o"), "vector").alias("s"))
    return per.groupBy(id_col).agg(F.array_sort(F.collect_list("s")).alias("parts")).select(
        id_col, F.flatten(F.transform("parts", lambda p: p.getField("vector"))).alias("features"))


def crossed_features(history: DataFrame, vocab: DataFrame) -> DataFrame:
    """Mixed-radix index of stage, match type and funding; ordinal of the sorted team tier pair."""
    def lookup(feature):
        v = vocab.where(F.col("feature") == feature).select(F.col("value").alias(f"_v_{feature}"),
                                                           F.col("idx").alias(f"i_{feature}"))
        return v

    sizes = vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    n_type = sizes.where(F.col("feature") == "match_type").select(F.col("n").alias("n_type"))
    n_vod = sizes.where(F.col("feature") == "vod_type").select(F.col("n").alias("n_vod"))
    base = history.select("content_id", F.get("match_stage", 0).alias("_v_match_stage"),
                          F.get("match_type", 0).alias("_v_match_type"), F.get("vod_type", 0).alias("_v_vod_type"),
                          "teams_tier").dropDuplicates(["content_id"])
    for f in ["match_stage", "match_type", "vod_type"]:
        base = base.join(lookup(f), f"_v_{f}", "left")
    from ..functions.windows import attach_totals
    base = attach_totals(attach_totals(base, n_type), n_vod)
    i = {f: F.coalesce(F.col(f"i_{f}"), F.lit(0)).cast("bigint") for f in ["match_stage", "match_type", "vod_type"]}
    cross = (i["match_stage"] * F.col("n_type") + i["match_type"]) * F.col("n_vod") + i["vod_type"]
    nums = F.transform(F.coalesce("teams_tier", F.array().cast("array<string>")),
                       lambda t: F.regexp_extract(t, r"^tier([0-9]+)$", 1))
    ok = (F.size(nums) == 2) & F.forall(nums, lambda x: x != "")
    srt = F.array_sort(F.transform(nums, lambda x: x.cast("int")))
    tier_pair = F.when(ok, F.get(srt, 0) * 10 + F.get(srt, 1))
    return base.select("content_id", cross.cast("bigint").alias("cross"), tier_pair.cast("int").alias("tier_pair"))


def augment_training(history: DataFrame, label: str, mask_weight: float = 0.5) -> DataFrame:
    """Base rows with a usable label, order-reversed copies, and team-masked copies of knockout matches."""
    base = history.where(F.col(label).isNotNull() & (F.col(label) >= 0)).select(
        "content_id", "teams", "continents", "teams_tier", "match_stage", F.col(label).alias("label"))
    b = base.select("content_id", F.lit("base").alias("copy"), "teams", "continents", "teams_tier", "label",
                    F.lit(1.0).alias("weight"))
    r = base.select("content_id", F.lit("reversed").alias("copy"), F.reverse("teams").alias("teams"),
                    F.reverse("continents").alias("continents"), F.reverse("teams_tier").alias("teams_tier"), "label",
                    F.lit(1.0).alias("weight"))
    ko = F.coalesce(F.array_contains("match_stage", "knockout") | F.array_contains("match_stage", "final"), F.lit(False))
    m = base.where(ko).select("content_id", F.lit("masked").alias("copy"), F.array(F.lit(UNKNOWN), F.lit(UNKNOWN)).alias("teams"),
                              "continents", "teams_tier", "label", F.lit(mask_weight).alias("weight"))
    return b.unionByName(r).unionByName(m)


def unseen_values(score: DataFrame, train: DataFrame, features=MATCH_FEATURES, id_col: str = "content_id") -> DataFrame:
    """Feature values of the scoring set that never occur in training, per feature."""
    s = feature_elements(score, features, id_col).where(F.col("value").isNotNull()).select("feature", "value").distinct()
    t = feature_elements(train, features, id_col).select("feature", "value").distinct()
    return s.join(t, ["feature", "value"], "left_anti")
