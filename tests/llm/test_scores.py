"""Quality and toxicity scores: accuracy on held-out labels, and the parts they are made of."""

import itertools
import math

import numpy as np
import pytest

from reelcast.llm.common import documents, labels
from reelcast.llm.line_quality import drop_low_quality, fit_line_quality, line_features, marginals, score_line_quality
from reelcast.llm.toxicity import OUTCOMES, Reader, clause_outcomes, fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return documents(spark, data_root("sf0.1")), labels(spark, data_root("sf0.1"))


def held_out_accuracy(scores, known, label):
    rows = scores.join(known, "doc_id").where("held_out").select("predicted", label).collect()
    return sum(r[0] == r[1] for r in rows) / len(rows), len(rows)


def test_quality_of_held_out_documents(tables, odd_documents):
    docs, known = tables
    model = fit_line_quality(docs, known)
    accuracy, n = held_out_accuracy(score_line_quality(docs, model), known, "quality")
    assert n > 500 and accuracy > 0.97
    clashing = odd_documents.selectExpr("*", "1 score", "2 held_out")
    rows = score_line_quality(clashing, model).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert drop_low_quality(clashing, model).columns == clashing.columns
    assert drop_low_quality(clashing, model).count() == sum(r.predicted for r in rows)


def test_toxicity_of_held_out_documents(tables, odd_documents):
    docs, known = tables
    model = fit_toxicity(docs, known)
    accuracy, n = held_out_accuracy(score_toxicity(docs, model), known, "toxic")
    assert n > 500 and accuracy > 0.97
    rows = score_toxicity(odd_documents.selectExpr("*", "1 score", "2 x"), model).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score < 0.5 for r in rows)


def test_scores_without_labels(odd_documents, tables):
    none = tables[1].limit(0)
    assert {r.score for r in score_line_quality(odd_documents, fit_line_quality(odd_documents, none)).collect()} == {0.5}
    assert all(r.score < 0.5 for r in score_toxicity(odd_documents, fit_toxicity(odd_documents, none)).collect())


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(0)
    lengths = [1, 4, 3, 1, 5]
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    scores, moves = rng.normal(size=bounds[-1]), rng.normal(size=(2, 2))
    good, pairs = marginals(scores, moves, bounds)
    expected, expected_pairs = [], np.zeros((2, 2))
    for a, b in itertools.pairwise(bounds):
        weights = {y: math.exp(sum(s for s, k in zip(scores[a:b], y) if k) + sum(moves[p] for p in itertools.pairwise(y)))
                   for y in itertools.product((0, 1), repeat=b - a)}
        total = sum(weights.values())
        expected += [sum(w for y, w in weights.items() if y[k]) / total for k in range(b - a)]
        for y, w in weights.items():
            for p in itertools.pairwise(y):
                expected_pairs[p] += w / total
    assert np.allclose(good, expected) and np.allclose(pairs, expected_pairs)


def test_line_features_of_a_small_text():
    x, counts, bounds = line_features([b"", b"A a a|\n\n A a a|\nend", b" "])
    assert bounds.tolist() == [0, 1, 4, 5] and counts.tolist() == [1, 3, 3, 1, 1]
    assert x[1:4, -1].tolist() == [0, 1, 0] and not x[0].any() and not x[4].any()


def test_clauses():
    insults = {"idiot": 5.0}
    outcomes = lambda text: [o for o, _ in clause_outcomes(text, insults)]
    assert outcomes("what an idiot") == ["insult"]
    assert outcomes("you are idiotic") == ["aimed insult"]
    assert outcomes("she is not an idiot") == ["denied insult"]
    assert outcomes("not one of those four words, idiot") == ["insult"]
    assert outcomes("they said that the man was an idiot") == ["reported insult"]
    # Threats made up for the test.
    assert outcomes("i will kill you") == ["aimed threat"] and outcomes("idiot that you are") == ["aimed insult"]
    assert outcomes("i will not kill you") == [] and outcomes("he said i will kill you") == []
    assert outcomes("kill the time until then with you") == ["threat"]
    assert outcomes("you kill time") == ["aimed threat"] and outcomes("never kill") == []


# Insults and threats are made up for the test.
@pytest.mark.parametrize("text, outcome", [
    ("I'm killing you", "aimed threat"), ("he killed you", "aimed threat"), ("They were never beaten", None), ("Ich habe dich geschlagen", "aimed threat"),
    ("she isn\u2019t an idiot", "denied insult"), ("You are not nice, you idiot", "aimed insult"), ("not bad, idiot", "denied insult"),
])
def test_clauses_in_whole_texts(text, outcome):
    counted = {o for o, v in zip(OUTCOMES, Reader({"idiot": 1.0}).features(f"Nothing here. {text}. Nor here.")) if v}
    assert counted == ({outcome} if outcome else set())
