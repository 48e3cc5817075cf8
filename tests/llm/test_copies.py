"""Exact and near copies, against comparing every pair of texts."""

import hashlib
import random
import re

import pytest
from small_documents import table

from reelcast.llm.components import connected_components
from reelcast.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, merge_runs
from reelcast.llm.near_dedup import drop_near_duplicates, near_duplicates


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_groups_match_a_dictionary(spark, similar_texts):
    texts = similar_texts + ["a b", "ab", " a  b ", None, "a b "]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(plain(t), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), hashlib.sha256(p.encode()).hexdigest()) for p, g in groups.items() for _, i in g}
    rows = exact_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == expected and len(rows) == len(texts)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_merging_in_many_rounds_changes_nothing(spark):
    from pyspark.sql import functions as F
    rows = spark.range(0, 3000, 1, 40).select(
        F.col("id"), (F.col("id") % 7).alias("n_chars"), (F.col("id") % 100).cast("string").cast("binary").alias("sha"),
        F.lit(1).cast("long").alias("check"), F.lit(1).alias("size"), F.spark_partition_id().alias("run"))
    key = lambda fan_in: {(bytes(r.sha), r.copies, r.best.id) for r in merge_runs(rows, fan_in).collect()}
    assert key(2) == key(100) and len(key(2)) == 100


def test_exact_filter_on_odd_rows(spark, odd_documents):
    clashing = odd_documents.selectExpr("*", "1 kept", "2 best", "3 sha", "4 kept_id", "5 run", "6 size")
    kept = drop_exact_duplicates(clashing)
    assert kept.columns == clashing.columns
    # One of the repeated rows, of the texts without words, of the long copies and of "word" stays each.
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 7, 8, 10]
    assert exact_duplicates(odd_documents).count() == odd_documents.count()
    assert drop_exact_duplicates(odd_documents.limit(0)).count() == 0


def brute_components(texts, width, percent):
    sets = []
    for t in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_groups_match_all_pairs(spark, similar_texts, width, percent):
    rows = near_duplicates(table(spark, similar_texts), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(similar_texts, width, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_copies_that_only_their_original_links(spark):
    """Each copy changes other words, so copies are alike to the original but not to each other."""
    base = [f"w{i}" for i in range(600)]
    texts = [" ".join("changed%d" % i if k % 600 in (i * 40, i * 40 + 13, i * 40 + 26) or k % 200 == i else w
                      for k, w in enumerate(base)) for i in range(14)]
    texts.insert(9, " ".join(base))
    rows = near_duplicates(table(spark, texts), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(texts, 3, 90)


def test_pairs_among_many_pages_of_one_template(spark):
    """Two pages fill the same gaps with other words. They are alike, but no third page is like either."""
    pick = random.Random(5)
    texts = []
    for pair in range(150):
        gaps = set(pick.sample(range(60), 6))
        texts += [" ".join(f"own{pair}{side}{k}" if k in gaps else f"w{k}" for k in range(60)) for side in "ab"]
    rows = near_duplicates(table(spark, texts), 1, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(texts, 1, 80)


def test_near_filter_on_odd_rows(spark, odd_documents):
    clashing = odd_documents.selectExpr("*", "1 kept", "2 component_id", "3 id", "4 bucket")
    kept = drop_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 1, 2, 3, 4, 5, 7, 8, 9]
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    from pyspark.sql import functions as F
    chain = spark.range(200).select((F.col("id") * 7 % 211).alias("a"), ((F.col("id") + 1) * 7 % 211).alias("b"))
    found = connected_components(chain.union(spark.createDataFrame([(500, 501)], "a long, b long"))).collect()
    assert {r.component for r in found} == {0, 500} and len(found) == 203


def test_a_null_id_has_no_component(spark):
    rows = [(5, "one two three four five six"), (None, "one two three four five six"), (6, "one two three four five six")]
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {5: (5, True), 6: (5, False), None: (None, True)}
