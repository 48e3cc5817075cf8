"""Packing tokenised documents into sequences of fixed size with as little waste as possible.

Best fit works on the histogram of lengths, which has no more entries than a sequence has places, so the plan takes
one small driver-side step at any corpus size. Documents then take the planned places by their rank within
their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelcast.llm.common import fresh_name, stage
from reelcast.llm.tokens import broadcast_tokenizer, checksum


def _cut(encoder, capacity: int, end_id: int, id_column: str, with_ids: bool):
    """A step that encodes batches of ids and texts to batches of pieces."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, bounds in encoder.value.encode(batch.column(1), end_id):
                total = np.diff(bounds)
                count = -(-total // capacity)
                row = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(row)) - (np.cumsum(count) - count)[row]
                lead = (total - 1) % capacity + 1  # the first piece takes what full pieces leave
                start = np.where(piece > 0, lead[row] + (piece - 1) * capacity, 0)
                cuts = np.append(bounds[row] + start, len(ids))
                columns = {
                    id_column: batch.column(0).take(pa.array(first + row)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start), "length": pa.array(np.diff(cuts)),
                    "ids_crc32": pa.array([checksum(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.view("<i4")))
                yield pa.RecordBatch.from_pydict(columns)

    return pieces


def _ranked(capacity: int, part: str, rank: str):
    """A step that numbers the pieces of each length within the partition."""
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column(batch.schema.get_field_index("length")).to_numpy()
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            ranks = np.empty(len(length), np.int64)
            ranks[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), here, np.int32)), pa.array(ranks)],
                                             names=[*batch.schema.names, part, rank])

    return ranked


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, decreasing, over counts of lengths.

    Each entry of the plan is ``(length, first_rank, last_rank, first_sequence, per_sequence, offset)``: the items of
    that length with these ranks fill consecutive sequences, ``per_sequence`` in each, from ``offset`` on.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free places -> runs of sequences: first number, how many
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        space = length
        while left:
            while space < capacity and not room.get(space):
                space += 1
            if space >= capacity:  # no open sequence has room: open as many as it takes
                space = capacity
                each = capacity // length
                room.setdefault(capacity, []).append((opened, -(-left // each)))
                opened += -(-left // each)
            first, size = room[space].pop()
            each = space // length
            full = min(size, left // each)
            for sequences, per in ((full, each), (min(1, size - full), left - full * each)):
                if sequences and per and left:
                    per = min(per, each)
                    taken = sequences * per
                    plan.append((length, rank, rank + taken - 1, first, per, capacity - space))
                    if space - per * length:
                        room.setdefault(space - per * length, []).append((first, sequences))
                    rank, left, first, size = rank + taken, left - taken, first + sequences, size - sequences
            if size:
                room[space].append((first, size))
    return plan


def _place(numbered: DataFrame, capacity: int, part: str, rank: str) -> DataFrame:
    """Plan for the lengths of all pieces, and let each piece take the place of its rank."""
    base = fresh_name(numbered, "base")
    runs = numbered.groupBy("length", part).agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("length", part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(base))
    # At most one row for each length.
    histogram = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    slots = numbered.sparkSession.createDataFrame(plan_places(histogram, capacity),
                                                  "slot_length long, low long, high long, first long, each long, lead long")
    placed = numbered.join(runs, ["length", part])
    at = F.col(rank) + F.col(base)
    # The plan has a few entries for each length, however large the corpus is.
    placed = placed.join(F.broadcast(slots), (placed["length"] == slots["slot_length"]) & at.between(slots["low"], slots["high"]))
    turn = at - slots["low"]
    return placed.select(*[placed[c] for c in numbered.columns if c not in (part, rank)],
                         (slots["first"] + F.floor(turn / slots["each"])).alias("sequence_id"),
                         (slots["lead"] + turn % slots["each"] * placed["length"]).alias("offset"))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence and a place in it: ``pieces`` with ``sequence_id`` and ``offset``.

    ``length`` (1 to ``capacity``) is the only column that is read. Sequences are gapless from offset 0. Equal
    rows each get a place of their own.
    """
    part, rank = fresh_name(pieces, "part"), fresh_name(pieces, "rank")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    numbered = pieces.mapInArrow(_ranked(capacity, part, rank), f"{fields}, `{part}` int, `{rank}` long")
    return _place(stage(numbered), capacity, part, rank)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0,
                   with_ids: bool = True, memory: int = 400_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` ids.

    Every document ends with ``end_id``. Only a longer one is cut, into full pieces; what is left over comes first. One
    row for each piece: the id, ``piece`` from 0, ``start`` (the document's ids before it), ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit integers), ``ids`` unless left out, ``sequence_id`` and ``offset``. A null text
    is empty and takes one place for its end id. Repeated rows are packed as often as they occur. Tasks remember
    ``memory`` words, which takes them about 1 KB for each; fewer make them slower.
    """
    encoder = broadcast_tokenizer(docs.sparkSession, tokenizer, memory)
    part, rank = (fresh_name(docs.select(id_column), n) for n in ("part", "rank"))
    cut, ranked = _cut(encoder, capacity, end_id, id_column, with_ids), _ranked(capacity, part, rank)
    schema = (f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
              + ", ids array<int>" * with_ids + f", `{part}` int, `{rank}` long")
    # Both steps share one Python process, and with it the memory of a task.
    numbered = docs.select(id_column, text_column).mapInArrow(lambda batches: ranked(cut(batches)), schema)
    return _place(stage(numbered), capacity, part, rank)
