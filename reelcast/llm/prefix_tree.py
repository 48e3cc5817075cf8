"""The tree of conversations that begin alike: which ones share their first turns, and what encoding those once would save.

Every turn has a digest of all turns up to it. Most of these are unique, and a count-min sketch proves that without a shuffle: its
estimates are never too low, so one means one. Only turns that may be shared, and one or two more for each conversation, are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelcast.llm.common import BLANKS, stage

#: Rows of the sketch, each with its own four bytes of a digest as hash, and the parts a row is merged in.
ROWS, PARTS = 2, 64
#: Cells of a row: eight for each prefix, up to this many. Beyond that more unique prefixes are shuffled, and the result is the same.
MOST_CELLS = 1 << 26
IDS_TOGETHER = 4_096


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each conversation's turns from 1, and chain their digests. ``last`` marks its last turn."""
    held, before = None, None

    def rows(found: list) -> pa.RecordBatch:
        kinds = [("conv", pa.int64()), ("depth", pa.int64()), ("prefix", pa.binary()), ("parent", pa.binary()), ("words", pa.int64()), ("last", pa.bool_())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*found), kinds)], names=[n for n, _ in kinds])

    for batch in batches:
        done = []
        for conv, digest, words in zip(*[batch.column(n).to_pylist() for n in ("conv", "digest", "words")]):
            if held:
                done.append((*held, held[0] != conv))
            depth, before = (held[1] + 1, held[2]) if held and held[0] == conv else (1, b"")
            held = (conv, depth, hashlib.sha256(before + digest).digest()[:16], before, words)
        if done:
            yield rows(done)
    if held:
        yield rows([(*held, True)])


def _cells(prefixes: pa.Array, cells: int) -> np.ndarray:
    """The cell of every digest in each row of the sketch."""
    joined = b"".join(prefixes.to_pylist())
    return (np.frombuffer(joined, "<u4").reshape(-1, 4)[:, :ROWS] & np.uint32(cells - 1)).T


def _sketch(paths: DataFrame, cells: int) -> np.ndarray:
    """Bits of the cells that two or more prefixes fell in."""
    part = cells // PARTS

    def fallen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.sort((_cells(batch.column(0), cells).astype(np.int64) + np.arange(ROWS)[:, None] * cells).ravel())
            bounds = np.searchsorted(at, np.arange(ROWS * PARTS + 1) * part)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(ROWS * PARTS)), pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.array((at % part).astype(np.int32)))], names=["part", "cells"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counts = None, None
        pack = lambda: pa.RecordBatch.from_arrays([pa.array([now]), pa.array([np.packbits(counts > 1).tobytes()])], names=["part", "bits"])
        for batch in batches:
            for number, found in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != now:
                    if now is not None:
                        yield pack()
                    now, counts = number, np.zeros(part, np.uint8)
                at, times = np.unique(found.values.to_numpy(), return_counts=True)
                counts[at] = np.minimum(counts[at] + np.minimum(times, 2), 2)
        if now is not None:
            yield pack()

    rows = (paths.select("prefix").mapInArrow(fallen, "part long, cells array<int>").where(F.size("cells") > 0)
            .repartition("part").sortWithinPartitions("part").mapInArrow(merged, "part long, bits binary").collect())
    bits = np.zeros((ROWS * PARTS, part // 8), np.uint8)  # at most ROWS * MOST_CELLS bits, here and in every task
    for row in rows:
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(ROWS, -1)


def _screened(paths: DataFrame) -> DataFrame:
    """``paths`` with ``shared`` and ``branches``: whether the prefix, and the one before it, may belong to several conversations."""
    cells = min(MOST_CELLS, max(1 << 12, 1 << (8 * paths.count()).bit_length()))
    sketch = paths.sparkSession.sparkContext.broadcast(_sketch(paths, cells))

    def twice(prefixes: pa.Array) -> np.ndarray:
        at = _cells(prefixes, cells)
        return np.all([(row[c >> 3] >> (7 - (c & 7)).astype(np.uint8)) & 1 for row, c in zip(sketch.value, at)], axis=0)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = batch.column("depth").to_numpy() == 1  # the root is above
            above = [p or b"\0" * 16 for p in batch.column("parent").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(twice(batch.column("prefix"))), pa.array(first | twice(pa.array(above, pa.binary())))],
                                             names=[*batch.schema.names, "shared", "branches"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in paths.schema)
    return paths.mapInArrow(looked_up, f"{schema}, shared boolean, branches boolean").drop("parent")


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each prefix's conversation ids, ascending, with commas between: ``prefix``, ``ends_sha256``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for prefix, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if prefix == now:
                    digest.update(b"," + ids.encode())
                    continue
                if now is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = prefix, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["prefix", "ends_sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], names=["prefix", "ends_sha256"])

    runs = ends.groupBy("prefix", F.floor(F.col("conv") / IDS_TOGETHER).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids"))
    return (runs.repartition("prefix").sortWithinPartitions("prefix", "run").select("prefix", "ids")
            .mapInArrow(hashed, "prefix binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one that all conversations share.

    ``turns`` has whole numbers ``conv_id`` and ``turn``, and ``role`` and ``text``; null texts and roles are empty. Turns are taken in order,
    null first, and those with equal numbers in a fixed order of their own. ``conversations`` may list ids that have no turns. Rows
    without a conversation are left out, and no conversations give no rows.

    A node is named by the smallest conversation below it, ``conv_id``, and its ``depth``. It has ``parent_conv_id`` (null at the root),
    ``n_convs`` below it, ``n_children``, ``n_leaves`` and ``saved_tokens`` of its subtree: the words that would not be encoded again if every
    node's last turn were encoded once. ``ends_sha256`` is the digest of the ids of conversations that end there.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat_ws("\n", F.octet_length(role), role, text), 256)), 1, 16)
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", digest.alias("digest"), F.regexp_count(text, F.lit(BLANKS.replace("[", "[^") + "+")).alias("words"))
    paths = stage(rows.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "digest").mapInArrow(
        _chained, "conv long, depth long, prefix binary, parent binary, words long, last boolean"))
    ids = paths.where("depth = 1").select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))).distinct()
    ids = stage(ids)
    top = ids.agg(F.min("conv")).first()[0]

    marked = _screened(paths)
    shared = marked.where("shared")
    groups = shared.groupBy("prefix").agg(F.min("conv").alias("owner"), F.count("*").alias("n"), F.min("last").alias("childless"))
    alone = marked.where("NOT shared AND (branches OR last)").select("*", F.col("conv").alias("owner"), F.lit(1).alias("n"), F.col("last").alias("childless"))
    known = shared.join(groups, "prefix").unionByName(alone)

    # A conversation counts for the nodes it owns, so that each node counts once in all subtrees that hold it.
    path = Window.partitionBy("conv").orderBy("depth")
    own = F.col("owner") == F.col("conv")
    above, below = F.lag(F.struct("depth", "owner")).over(path), F.lead(F.struct("depth", "owner")).over(path)
    saved = F.sum(F.when(own, (F.col("n") - 1) * F.col("words")).otherwise(0)).over(path.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    known = stage(known.select(
        "conv", "depth", "prefix", "last", "shared", "branches", own.alias("own"), saved.alias("saved_tokens"),
        F.when(F.col("depth") == 1, top).when(above["depth"] == F.col("depth") - 1, above["owner"]).otherwise(F.col("conv")).alias("parent_conv_id"),
        F.coalesce((below["depth"] == F.col("depth") + 1) & (below["owner"] == F.col("conv")), F.lit(False)).cast("long").alias("child"),
        F.max(F.col("last") & F.col("childless") & own).over(Window.partitionBy("conv")).cast("long").alias("leaf")))

    whole = [F.count("*").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    nodes = known.where("shared").groupBy("prefix").agg(F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"), *whole)
    nodes = (nodes.join(_id_digests(known.where("shared AND last").select("prefix", "conv")), "prefix", "left")
             .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("prefix"))

    def single(rows: DataFrame, parent: str) -> DataFrame:
        """Nodes of one conversation."""
        return rows.select(F.col("conv").alias("conv_id"), "depth", F.col(parent).alias("parent_conv_id"), F.lit(1).alias("n_convs"),
                           F.when(F.col("last"), 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
                           F.sha2(F.when(F.col("last"), F.col("conv").cast("string")).otherwise(""), 256).alias("ends_sha256"))

    silent = ids.join(paths.where("depth = 1").select("conv"), "conv", "left_anti").select(F.lit(b"").alias("prefix"), "conv")
    ends = _id_digests(silent).first()
    sums = known.where("depth = 1").agg(F.sum(F.col("own").cast("long")), F.sum("leaf"), F.sum("saved_tokens")).first()
    root = [(top, 0, None, ids.count(), sums[0] or 0, sums[1] or 1, sums[2] or 0, ends.ends_sha256 if ends else hashlib.sha256().hexdigest())]
    root = turns.sparkSession.createDataFrame(root if top is not None else [], "conv_id long, depth long, parent_conv_id long, n_convs long, "
                                              "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    nodes = (nodes.unionByName(root).unionByName(single(known.where("NOT shared AND branches"), "parent_conv_id"))
             .unionByName(single(marked.where("NOT shared AND NOT branches"), "conv")))
    return nodes.select(*[F.col(c).cast("long") for c in nodes.columns if c != "ends_sha256"], "ends_sha256")
