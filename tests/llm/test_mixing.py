"""Poisson replication: the distribution, the shares it reaches, and odd rows."""

import math

from small_documents import COLUMNS

from reelcast.llm.mixing import mix_sources, poisson_steps


def test_steps_are_the_poisson_distribution(spark):
    rates = spark.createDataFrame([("a", 0.0), ("b", 0.3), ("c", 4.0), ("d", 900.0)], "source string, rate double")
    for r in poisson_steps(rates).collect():
        rate = dict(rates.collect())[r.source]
        total = 0.0
        for k, reached in enumerate(r.steps):
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else float(k == 0)
            assert math.isclose(reached, total, abs_tol=1e-9)
        assert total > 1 - 1e-12


def test_mix_reaches_its_weights(spark):
    text = "x" * 50
    docs = spark.createDataFrame([(i, text, "en", "big" if i % 10 else "small", 50) for i in range(20_000)], COLUMNS)
    weights = spark.createDataFrame([("big", 3.0), ("small", 2.0), ("absent", 5.0)], "source string, weight double")
    rows = mix_sources(docs, weights, copy_column="copy").collect()
    share = sum(r.source == "small" for r in rows) / len(rows)
    assert abs(share - 0.4) < 0.02 and abs(len(rows) - 20_000) < 600
    copies = {}
    for r in rows:
        copies.setdefault(r.doc_id, []).append(r["copy"])
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())
    again = mix_sources(docs, weights, copy_column="copy").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert sorted(map(tuple, rows)) != sorted(map(tuple, mix_sources(docs, weights, seed=5, copy_column="copy").collect()))


def test_mix_of_odd_rows(spark, odd_documents):
    clashing = odd_documents.selectExpr("*", "1 steps", "2 mix_copy", "3 rate", "4 weight", "5 mix_source")
    mixed = mix_sources(clashing)
    assert mixed.columns == clashing.columns and mixed.count() >= 0
    assert mix_sources(odd_documents.limit(0)).count() == 0
    only = spark.createDataFrame([(None, 1.0)], "source string, weight double")
    assert {r.source for r in mix_sources(odd_documents, only).collect()} <= {None}
