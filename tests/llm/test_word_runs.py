"""Repeated passages that do not keep to lines. The texts are made up for the tests."""

import random
import re
import time

import pytest
from row_checks import shuffle_files
from small_documents import table

from reelcast.llm.line_windows import drop_repeated_passages, repeated_spans
from reelcast.llm.word_runs import LEAST, drop_repeated_runs


def without_later_runs(texts):
    """Drop the words of every run seen before, in order of documents."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for k in range(len(words) - LEAST + 1):
            run = tuple(words[k:k + LEAST])
            gone |= set(range(k, k + LEAST)) if run in seen else set()
            seen.add(run)
        out[i] = [w for k, w in enumerate(words) if k not in gone], len(gone)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_later_runs_go(spark, seed):
    rng = random.Random(seed)
    some = lambda n: [f"é{rng.randrange(5000)}" for _ in range(n)]
    passages = [some(n) for n in (49, 50, 51, 75, 130, 400)]
    texts = [None, "", "a b c", " ".join(["again"] * 300), " ".join(["buy", "now", "or", "never"] * 40), " ".join(["again"] * 120)]
    for _ in range(80):
        words = some(rng.randrange(60))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            start = rng.randrange(0, 30)
            words += passage[start:] if rng.random() < 0.4 else passage
            words += some(rng.randrange(40))
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t "]) for w in words))
    rows = drop_repeated_runs(table(spark, texts)).collect()
    assert {r.doc_id: ((r.text or "").split(), r.n_removed_words) for r in rows} == without_later_runs(texts)
    assert len(rows) == len(texts) and rows[[r.doc_id for r in rows].index(0)].text is None


def test_runs_of_odd_rows(odd_documents):
    clashing = odd_documents.selectExpr("*", "1 first", "2 cuts", "3 cut_id", "4 cut", "5 n_removed_words")
    rows = drop_repeated_runs(clashing)
    assert rows.columns == clashing.columns
    got = {r.doc_id: r for r in rows.collect()}
    assert rows.count() == odd_documents.count() and got[2].text is None and got[3].text == "" and got[None].text == "lost"
    # The long text repeats itself every 977 words, and its copy goes entirely.
    assert len(got[5].text.split()) == 977 and not got[6].text.strip()
    assert drop_repeated_runs(odd_documents.limit(0)).count() == 0


def test_lines_and_runs_go_together(spark):
    rng = random.Random(3)
    lines = [f"line {k}" for k in range(12)]
    texts = ["\n".join(rng.choice([*lines, ""]) for _ in range(rng.randrange(12))) for _ in range(60)]
    docs = table(spark, texts)
    alone = {r.doc_id: (r.text, r.n_removed_lines) for r in drop_repeated_passages(docs).collect()}
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in drop_repeated_runs(docs, repeated_spans(docs)).collect()} == alone
    # A run that begins within a line which goes as part of three equal lines.
    run = " ".join(f"r{k}" for k in range(60))
    docs = table(spark, [f"one\ntwo\nthree {run} end", f"start\none\ntwo\nthree {run} end\nrest", f"new {run} words"])
    got = {r.doc_id: (r.text, r.n_removed_words, r.n_removed_lines) for r in drop_repeated_runs(docs, repeated_spans(docs)).collect()}
    assert got[1] == ("start\nrest", 64, 3) and got[2] == ("new  words", 60, 0)


def test_shuffled_texts_leave_the_disk(spark):
    docs = table(spark, [" ".join(f"w{i % 7}x{k}" for k in range(120)) for i in range(40)])
    before = set(shuffle_files(spark))
    found = drop_repeated_runs(docs, repeated_spans(docs))
    for _ in range(50):  # they are removed in the background
        if not set(shuffle_files(spark)) - before:
            break
        time.sleep(0.2)
    assert not set(shuffle_files(spark)) - before
    assert sum(r.n_removed_words for r in found.collect()) == 33 * 120
