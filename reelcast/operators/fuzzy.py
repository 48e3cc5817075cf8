"""Fuzzy correction of names against a vocabulary, by edit distance 1.

Instead of comparing every name with every vocabulary entry, both sides emit their deletion
neighbourhood (the value itself and each one-character deletion). Two values within edit distance
1 always share a neighbourhood key, so an equi join on the key finds every candidate; candidates
are then confirmed with ``levenshtein``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _neighbourhood(col: str):
    s = F.col(col)
    deletions = F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
                            lambda i: F.concat(F.substring(s, 1, i - 1), F.substring(s, i + 1, 1 << 30)))
    return F.explode(F.array_distinct(F.concat(F.array(s), deletions)))


def fuzzy_correct(names: DataFrame, vocabulary: DataFrame, name_col: str = "name", vocab_col: str = "value") -> DataFrame:
    """For each distinct name: itself if known, else the smallest vocabulary value at distance 1."""
    n = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    v = vocabulary.select(F.col(vocab_col).alias("value")).where(F.col("value").isNotNull()).distinct()
    known = n.join(v, n["name"] == v["value"], "left_semi").withColumn("_known", F.lit(True))
    nk = n.select("name", _neighbourhood("name").alias("k"))
    vk = v.select("value", _neighbourhood("value").alias("k"))
    cand = (nk.join(vk, "k").where(F.levenshtein("name", "value") == 1)
            .groupBy("name").agg(F.min("value").alias("best")))
    out = n.join(known, "name", "left").join(cand, "name", "left")
    corrected = F.when(F.col("_known"), F.col("name")).otherwise(F.coalesce("best", "name"))
    changed = F.coalesce(~F.col("_known").isNotNull() & F.col("best").isNotNull(), F.lit(False))
    return out.select("name", corrected.alias("corrected"), changed.alias("changed"))
