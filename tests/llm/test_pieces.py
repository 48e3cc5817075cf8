"""Pieces against the sentencepiece library, text by text."""

import os
import random

import pytest
from pyspark.sql import functions as F
from row_checks import shuffle_files
from sentencepiece import SentencePieceProcessor
from small_documents import table

from reelcast.llm.common import documents
from reelcast.llm.pieces import decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _check(docs, library):
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    encoded = encode_pieces(docs)
    rows = encoded.collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.pieces == library.encode(texts[row.doc_id]), repr(texts[row.doc_id][:80])
    for row in decode_pieces(encoded).collect():
        assert row.text == library.decode(library.encode(texts[row.doc_id]))


def test_odd_texts(spark, odd_documents, library):
    _check(odd_documents, library)
    _check(odd_documents.limit(0), library)
    marks = ["▁", "▁▁ a", "a▁b", "a ", "  a   b  ", "x\ty\n\nz", "<s> </s><unk>", "\x00a \x00", "𝒳 é　x", " " * 40 + "deep", "▁ "]
    _check(table(spark, [None, "", " ", *marks, *marks]), library)


def test_small_blocks(spark, data_root, library):
    docs = documents(spark, data_root("sf0.001"))
    small = {r.doc_id: r.pieces for r in encode_pieces(docs, block_bytes=5_000).collect()}
    assert small == {r.doc_id: library.encode(r.text or "") for r in docs.collect()}


def test_only_distinct_words_are_shuffled(spark, library):
    rng = random.Random(3)
    docs = table(spark, [" ".join(rng.choices(["some", "common", "words", "of", "a", "text", "in", "no", "order"], k=200_000)) for _ in range(6)]).cache()
    docs.count()
    before = shuffle_files(spark)
    assert encode_pieces(docs).select(F.sum(F.size("pieces"))).first()[0] == sum(len(library.encode(r.text)) for r in docs.collect())
    assert sum(size for file, size in shuffle_files(spark).items() if file not in before) < 50_000
    docs.unpersist()


def test_any_ids_decode_as_in_the_library(spark, library):
    rng = random.Random(1)
    picks = [lambda: rng.choice([0, 1, 2, 259, library.piece_to_id("▁")]), lambda: rng.randrange(3, 259), lambda: rng.randrange(32_000)]
    rows = [(i, [rng.choice(picks)() for _ in range(rng.randrange(7))], "old") for i in range(2_000)] + [(2_000, None, "old")]
    decoded = decode_pieces(spark.createDataFrame(rows, "id long, pieces array<int>, text string"))
    assert decoded.columns == ["id", "text"]
    assert {r.id: r.text for r in decoded.collect()} == {i: library.decode(ids or []) for i, ids, _ in rows}


def test_other_models_are_refused(spark, monkeypatch, library):
    from reelcast.llm import pieces

    class Crossing:
        processor = type("P", (), {"get_piece_size": lambda _: 1, "id_to_piece": lambda _, i: "of▁the"})()

    monkeypatch.setattr(pieces, "PieceModel", lambda file: Crossing)
    with pytest.raises(ValueError, match="cross words"):
        encode_pieces(table(spark, ["a"]).withColumn("n", F.lit(1)))
