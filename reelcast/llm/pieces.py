"""Token ids of a SentencePiece model, and texts from them, with every distinct word segmented once.

The model marks spaces, and none of its pieces goes on past the marks before a word. So a text's ids are those of its marked
words, one after another. Texts become lists of word numbers, the distinct words become a table, and the ids in that table are
put back by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.common import stage_by, then_released
from reelcast.llm.words import groups, hash_spans

MARK = "▁"

#: A byte that no UTF-8 text has.
OPENS = b"\xff"


class PieceModel:
    """A SentencePiece model that a task loads when it first needs it."""

    def __init__(self, file: bytes):
        self.file, self.loaded = file, None

    def __getstate__(self):
        return {"file": self.file, "loaded": None}

    @property
    def processor(self):
        if self.loaded is None:
            from sentencepiece import SentencePieceProcessor
            self.loaded = SentencePieceProcessor(model_proto=self.file)
        return self.loaded


def broadcast_model(spark: SparkSession, path: str | None = None):
    """The model file, read once on the driver. Without a path, it is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.

    A model is refused if its pieces can cross from one word into the next, or if it rewrites texts beyond marking spaces.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = PieceModel(file.read())
    sp = model.processor
    if any(MARK in sp.id_to_piece(i).lstrip(MARK) for i in range(sp.get_piece_size())):
        raise ValueError("this model has pieces that cross words")
    if sp.normalize(" a  ﬁ\t½ ") != f"{MARK * 2}a{MARK * 2}ﬁ\t½{MARK}":
        raise ValueError("this model changes texts before it segments them")
    return spark.sparkContext.broadcast(model)


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in few bytes: first all low bytes, then all second ones, and so on, compressed."""
    planes = np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<i4").ravel()


def _spans(joined: bytes, starts: np.ndarray) -> pa.Array:
    """The stretches of ``joined`` from each start to the next one, without a copy."""
    offsets = pa.py_buffer(np.append(starts, len(joined)).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(joined)])


def _numbered(batches: Iterator[pa.RecordBatch], buckets: int, most: int) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as numbers into the block's distinct marked words. A word has the spaces before it.

    A block has a row for the words of each bucket, and one with the texts behind them (``bucket`` is ``buckets``). Common words have
    small numbers, which pack well. In a row of words, the byte ``OPENS`` stands for the first space of each.
    """
    block = TaskContext.get().partitionId() << 33
    for batch in batches:
        for first, texts in groups(batch.column(1), most):
            joined = b"".join(b" " + t.replace(MARK.encode(), b" ") if t else t for t in texts)
            sizes = np.array([len(t) + 1 - 2 * t.count(MARK.encode()) if t else 0 for t in texts])
            data, ends = np.frombuffer(joined, np.uint8), np.cumsum(sizes)
            opens = data == 0x20
            opens[1:] &= data[:-1] != 0x20
            opens[(ends - sizes)[sizes > 0]] = True
            starts = np.flatnonzero(opens)
            words = _spans(joined, starts).dictionary_encode()
            ends = np.searchsorted(starts, ends)
            del joined, data, opens, starts  # each as large as the texts
            index = words.indices.to_numpy()
            common = np.argsort(-np.bincount(index, minlength=len(words.dictionary)), kind="stable")
            number = np.empty(len(common), np.int32)
            number[common] = np.arange(len(common))

            _, offsets, letters = words.dictionary.buffers()
            offsets = np.frombuffer(offsets or b"\0" * 4, np.int32)[:len(common) + 1].astype(np.int64)
            letters = np.frombuffer((letters.to_pybytes() if letters else b"") + b"\0" * 8, np.uint8)
            bucket = (hash_spans(letters, offsets[:-1], offsets[1:]) % np.uint64(buckets))[common].astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            held = words.dictionary.take(pa.array(common[order])).to_pylist()
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            filled = np.flatnonzero(np.diff(cuts))
            rows = [b"".join([OPENS + w[1:] for w in held[cuts[k]:cuts[k + 1]]]) for k in filled]
            none, n = [None] * len(rows), len(rows)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n + 1, block)), pa.array([*filled, buckets], pa.int32()), pa.array([*map(len, rows), len(index)], pa.int32()),
                pa.array([*(pa.compress(r, "zstd", asbytes=True) for r in rows), _pack(number[index])], pa.binary()),
                pa.array([*none, len(common)], pa.int32()), pa.array([*none, _pack(bucket)], pa.binary()),
                pa.ListArray.from_arrays([0] * (n + 1) + [len(texts)], batch.column(0).slice(first, len(texts))),
                pa.ListArray.from_arrays([0] * (n + 1) + [len(texts)], pa.array(ends, pa.int32()))],
                names=["block", "bucket", "n", "words", "n_distinct", "buckets", "ids", "ends"])
            block += 1


def _assembled(batches: Iterator[pa.RecordBatch], id_column: str) -> Iterator[pa.RecordBatch]:
    """Put the pieces of a block's words in the places of the words in its texts."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.select(["n", "words", "n_distinct", "buckets", "found"]).slice(k, 1).to_pylist()[0]
            found, none = sorted(row["found"] or [], key=itemgetter("bucket")), np.zeros(0, np.int32)
            size = np.concatenate([none, *(_unpack(f["words"], f["n"]) for f in found)])
            pool = np.concatenate([none, *(_unpack(f["pieces"], f["n_pieces"]) for f in found)])
            at = np.argsort(np.argsort(_unpack(row["buckets"], row["n_distinct"]), kind="stable"))  # where each number's pieces are
            words = at[_unpack(row["words"], row["n"])]
            begins = np.cumsum(size, dtype=np.int32) - size
            ids, ends = batch.column("ids")[k].values, np.concatenate(([0], batch.column("ends")[k].values.to_numpy()))
            for first in range(0, len(ids), 1_000):
                cuts = ends[first:first + 1_001]
                own = words[cuts[0]:cuts[-1]]
                each = size[own]
                done = np.concatenate(([0], np.cumsum(each, dtype=np.int32))).astype(np.int32)
                where = np.repeat(begins[own] - done[:-1], each) + np.arange(done[-1], dtype=np.int32)
                bounds = pa.array(done[cuts - cuts[0]], pa.int32())
                yield pa.RecordBatch.from_arrays([ids.slice(first, 1_000), pa.ListArray.from_arrays(bounds, pa.array(pool[where]))],
                                                 names=[id_column, "pieces"])


def encode_pieces(docs: DataFrame, model: str | None = None, id_column: str = "doc_id", text_column: str = "text",
                  block_bytes: int = 16 << 20) -> DataFrame:
    """The model's ids of every text, without begin or end ids: the id column and ``pieces``, one row for each row of ``docs``.

    ``model`` is the path of a model file. A null or empty text has no pieces. Ids may be null or repeat; other columns of
    ``docs`` are left out. Texts are numbered in blocks of about ``block_bytes``; a longer text is a block of its own. What meets
    in the shuffle are the distinct words of blocks, so a word that stands everywhere comes once from each block.
    """
    spark = docs.sparkSession
    loaded, buckets = broadcast_model(spark, model), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = loaded.value.processor
        mark = [sp.piece_to_id(MARK)]
        for batch in batches:
            rows = [pa.decompress(w, n, "zstd", asbytes=True) for n, w in zip(*[batch.column(c).to_pylist() for c in ("n", "words")])]
            joined = b"".join(rows)
            starts = np.flatnonzero(np.frombuffer(joined, np.uint8) == OPENS[0])
            words = _spans(joined, starts).dictionary_encode()
            # The library marks one space by itself; a lone mark would be an empty text for it.
            ids = [pa.array([], pa.list_(pa.int32()))]
            for k in range(0, len(words.dictionary), 20_000):  # as Python lists they take many times the memory
                found = sp.encode([w[1:].decode() for w in words.dictionary.slice(k, 20_000).to_pylist()], num_threads=1)
                ids.append(pa.array([i or mark for i in found], pa.list_(pa.int32())))
            ids = pa.concat_arrays(ids).take(words.indices)
            ends = np.cumsum([r.count(OPENS) for r in rows])
            parts = [ids.slice(a, b - a) for a, b in zip([0, *ends], ends)]
            pieces = [p.flatten().to_numpy() for p in parts]
            yield pa.RecordBatch.from_arrays([
                *batch.select(["block", "bucket"]).columns, pa.array(map(len, parts), pa.int32()),
                pa.array([_pack(p.value_lengths().to_numpy()) for p in parts]), pa.array(map(len, pieces), pa.int32()), pa.array(map(_pack, pieces))],
                names=["block", "bucket", "n", "words", "n_pieces", "pieces"])

    kind = docs.schema[id_column].dataType.simpleString()
    blocks = stage_by(docs.select(id_column, text_column).mapInArrow(
        lambda batches: then_released(_numbered(batches, buckets, block_bytes)),
        f"block long, bucket int, n int, words binary, n_distinct int, buckets binary, ids array<{kind}>, ends array<int>"), "block", buckets)
    table = (blocks.where(F.col("bucket") < buckets).select("block", "bucket", "n", "words").repartition("bucket")
             .mapInArrow(lambda batches: then_released(segmented(batches)), "block long, bucket int, n int, words binary, n_pieces int, pieces binary"))
    found = table.groupBy("block").agg(F.collect_list(F.struct("bucket", "n", "words", "n_pieces", "pieces")).alias("found"))
    # Texts outweigh the pieces of their distinct words, so only the latter move.
    both = blocks.where(F.col("bucket") == buckets).join(found, "block", "left")
    return both.mapInArrow(lambda batches: then_released(_assembled(batches, id_column)), f"`{id_column}` {kind}, pieces array<int>")


def _surfaces(sp) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """What each piece adds to a text, what it starts a text with, and which pieces are no text."""
    def plain(i: int, before: list[int], cut: int) -> bytes:
        return bytes([int(sp.id_to_piece(i)[3:-1], 16)]) if sp.is_byte(i) else sp.decode([*before, i]).encode()[cut:]

    letter, every = sp.piece_to_id("a"), range(sp.get_piece_size())
    special = np.array([sp.is_control(i) or sp.is_unknown(i) for i in every])
    return pa.array([plain(i, [letter], 1) for i in every]), pa.array([plain(i, [], 0) for i in every]), special


def decode_pieces(encoded: DataFrame, model: str | None = None, pieces_column: str = "pieces", text_column: str = "text") -> DataFrame:
    """``encoded`` with the text of its pieces in ``text_column``, in place of the pieces. Null has the empty text.

    Pieces are put together from a table of what each one says. The library decodes what is rare: texts that start with a
    lone mark or hold control pieces, and bytes that make no character. A null among the pieces is an error. A column that has the
    name of ``text_column`` already is replaced.
    """
    loaded = broadcast_model(encoded.sparkSession, model)
    others = [f for f in encoded.schema if f.name not in (pieces_column, text_column)]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = loaded.value.processor
        adds, starts, special = _surfaces(sp)
        for batch in (b.slice(k, 1_000) for b in batches for k in range(0, b.num_rows, 1_000)):
            lists = batch.column(batch.num_columns - 1)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            ids, ends = lists.flatten().to_numpy(), np.cumsum(sizes)
            whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), adds.take(pa.array(ids))), b"")
            filled = np.flatnonzero(sizes)
            heads = (ends - sizes)[filled]
            first = pa.array(ids[heads])
            rare = np.logical_or.reduceat(special[ids], heads) | (ids[heads] == sp.piece_to_id(MARK)) if len(heads) else heads
            texts = [""] * len(sizes)
            for k, text, inner, start, ask in zip(filled.tolist(), whole.take(pa.array(filled)).to_pylist(), adds.take(first).to_pylist(),
                                                  starts.take(first).to_pylist(), rare.tolist()):
                try:
                    texts[k] = sp.decode(lists[k].as_py()) if ask else (start + text[len(inner):]).decode()
                except UnicodeDecodeError:
                    texts[k] = sp.decode(lists[k].as_py())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*batch.schema.names[:-1], text_column])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return encoded.select(*[f"`{f.name}`" for f in others], pieces_column).mapInArrow(
        lambda batches: then_released(joined(batches)), f"{schema}`{text_column}` string")
