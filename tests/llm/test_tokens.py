"""Token ids, token files and packing, against the tokenizers library on whole texts."""

import glob
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from small_documents import table

from reelcast.llm.packing import pack_documents, pack_pieces, plan_places
from reelcast.llm.token_files import read_token_files, with_checksums, write_token_files
from reelcast.llm.tokens import Encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WHOLE = Tokenizer.from_file(FILE)
with open(FILE, encoding="utf-8") as file:
    ENCODER = Encoder(file.read(), memory=500)


def whole(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


def encoded(texts):
    return [ids[a:b].tolist() for _, ids, bounds in ENCODER.encode(pa.array(texts, pa.string()), 7) for a, b in zip(bounds, bounds[1:])]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n\t\r\x1c\x1f\x85\xa0 .,!?'ab sé1İ"), st.characters(exclude_categories=["Cs"])),
                        max_size=60), min_size=1, max_size=4))
def test_words_encoded_apart_give_the_ids_of_the_whole_text(texts):
    assert encoded(texts) == [[*whole(t), 7] for t in texts]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["<|endoftext|>", " ", "  ", "\n", "word", " the", ".", ",", "é", "1", "<|", "|>"]), max_size=9).map("".join), min_size=1, max_size=4))
def test_special_tokens_have_their_own_ids(texts):
    assert encoded(texts) == [[*whole(t), 7] for t in texts]
    assert encoded(["a <|endoftext|> b"])[0].count(50256) == 1


def test_very_long_text_in_slices():
    texts = ["start", "é word, next\n\n  line " * 500_000, None, "end"]
    assert encoded(texts) == [[*whole(t), 7] for t in texts]


def test_token_files_round_trip(spark, tmp_path, similar_texts):
    path = str(tmp_path / "tokens")
    write_token_files(table(spark, similar_texts), path)
    rows = read_token_files(spark, path).orderBy("doc_id").collect()
    before = 0
    for row, text in zip(rows, similar_texts, strict=True):
        assert (row.start, row.ids, row.n_tokens) == (before, [*whole(text), 2], len(row.ids))
        before += row.n_tokens
    sums = {r.doc_id: r.ids_crc32 for r in with_checksums(read_token_files(spark, path)).collect()}
    assert sums == {r.doc_id: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}
    plan = read_token_files(spark, path).where("doc_id = 5").select("ids")._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,5)" in plan


def test_token_file_layout(spark, tmp_path, similar_texts):
    path = str(tmp_path / "tokens")
    write_token_files(table(spark, similar_texts), path)
    group = pq.ParquetFile(max(glob.glob(f"{path}/*.parquet"), key=os.path.getsize)).metadata.row_group(0)
    columns = {group.column(k).path_in_schema.split(".")[0]: group.column(k) for k in range(group.num_columns)}
    assert "RLE_DICTIONARY" in columns["ids"].encodings and "DELTA_BINARY_PACKED" in columns["first"].encodings
    assert columns["doc_id"].has_column_index and columns["ids"].has_offset_index


def test_token_files_with_odd_rows(spark, tmp_path, odd_documents):
    path = str(tmp_path / "tokens")
    write_token_files(odd_documents.selectExpr("*", "1 shard", "2 ids"), path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    assert sum(r.n_tokens for r in rows[:-1]) == rows[-1].start and rows[3].ids == [2]
    write_token_files(odd_documents.limit(0), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def check_places(rows, capacity):
    """Every sequence is filled from 0 without gaps or overlaps."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packed_documents(spark, odd_documents):
    rows = pack_documents(odd_documents.selectExpr("*", "1 length", "2 rank", "3 part"), capacity=64).collect()
    check_places(rows, 64)
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        if i == 1:  # the row is there twice
            pieces = pieces[::2]
        assert [x for r in pieces for x in r.ids] == [*whole(text), 0]
        assert all(r.length == 64 for r in pieces[1:]) and all(r.start == sum(p.length for p in pieces[:r.piece]) for r in pieces)
    assert pack_documents(odd_documents.limit(0)).count() == 0


def test_few_sequences(spark):
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(5, 1.2, 20_000).astype(int) + 1, 2048)
    rows = pack_pieces(spark.createDataFrame([(int(x),) for x in lengths], "length long").repartition(7)).collect()
    assert sorted(r.length for r in rows) == sorted(lengths.tolist())
    assert check_places(rows, 2048) <= 1.002 * -(-int(lengths.sum()) // 2048)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 60), max_size=12))
def test_plan_is_best_fit_decreasing(counts):
    """As many sequences as the textbook method opens, one item at a time."""
    space = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            able = [(s, k) for k, s in enumerate(space) if s >= length]
            if able:
                space[min(able)[1]] -= length
            else:
                space.append(20 - length)
    plan = plan_places(counts, 20)
    used = {first + k // each for _, low, high, first, each, _ in plan for k in range(high - low + 1)}
    assert len(used) == len(space)
    assert {n: sum(high - low + 1 for x, low, high, *_ in plan if x == n) for n in counts} == counts
