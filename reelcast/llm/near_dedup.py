"""Near copies by MinHash: one-permutation sketches, banded buckets, star-shaped candidates, exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.common import fresh_name, stage
from reelcast.llm.components import connected_components
from reelcast.llm.words import Words, groups, mix, shingles

#: 32 bands of 8 bins: two sets that share 85 % of their elements miss each other in all bands once in 25,000 times.
BANDS, ROWS = 32, 8
BINS = BANDS * ROWS

#: Hubs of a bucket in each round. They link most of what is alike; members still apart afterwards are joined exactly.
HUBS = (1, 2, 4)

SLOTS = 1 << 20


def sketch(elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-permutation MinHash of a sorted set of hashes: the smallest hash in each bin, and which bins have one.

    The upper bits of a hash name its bin, so the first hash of a bin in sorted order is its smallest.
    """
    bins = (elements >> np.uint64(64 - int(BINS).bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[first]], filled[bins[first]] = elements[first], True
    return values, filled


def densify(values: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill empty bins in place, optimally: each takes the value of a full bin that its own random walk meets first.

    The walk depends on the bin alone, so two sketches that agree where it ends agree in the bin too. Every row
    must have a full bin.
    """
    rows, bins = np.nonzero(~filled)
    step = 0
    while len(rows):
        step += 1
        target = (mix(bins.astype(np.uint64) + np.uint64(step * BINS)) % np.uint64(BINS)).astype(np.int64)
        hit = filled[rows, target]
        values[rows[hit], bins[hit]] = values[rows[hit], target[hit]]
        rows, bins = rows[~hit], bins[~hit]
    return values


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in groups(batch.column(1)):
            words = Words([t.lower() for t in texts])
            h = words.hashes()
            sets = [shingles(h[a:b], width) for a, b in zip(words.bounds, words.bounds[1:])]
            sizes = np.array([len(s) for s in sets])
            some = np.flatnonzero(sizes)
            bands = np.zeros((len(texts), BANDS), np.uint64)
            if len(some):
                pairs = [sketch(sets[k]) for k in some]
                values = densify(np.array([v for v, _ in pairs]), np.array([f for _, f in pairs])).reshape(-1, BANDS, ROWS)
                band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(some), 1))
                for r in range(ROWS):
                    band = mix(band + values[:, :, r])
                bands[some] = band
            sums = [(int(s.sum(dtype=np.uint64)), int(mix(s ^ np.uint64(1)).sum(dtype=np.uint64))) for s in sets]
            offsets = pa.array(np.concatenate(([0], np.cumsum(np.where(sizes > 0, BANDS, 0)))), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(texts)), pa.array(sizes, pa.int64()),
                pa.array(np.array([a for a, _ in sums], np.uint64).view(np.int64)),
                pa.array(np.array([b for _, b in sums], np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(offsets, pa.array(bands[some].reshape(-1).view(np.int64)))],
                names=["id", "n_shingles", "sum1", "sum2", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in groups(batch.column(1)):
            words = Words([t.lower() for t in texts])
            h = words.hashes()
            sets = [shingles(h[a:b], width) for a, b in zip(words.bounds, words.bounds[1:])]
            offsets = pa.array(np.concatenate(([0], np.cumsum([len(s) for s in sets]))), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(texts)),
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))], names=["id", "elements"])


def _among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``id`` is wanted. Most others are left out before texts are shuffled.

    Ids are hashed to ``SLOTS`` slots, and the slots in use are broadcast: a million numbers at most.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    used = wanted.select(slot.alias("slot")).distinct()
    return rows.join(F.broadcast(used), slot == used["slot"], "left_semi").join(wanted, "id", "left_semi")


def _hubs(members: DataFrame, hubs: int) -> DataFrame:
    """The best connected members of each bucket, one from each of ``hubs`` random parts: ``bucket``, ``hub``, ..."""
    best = F.max(F.struct("mates", "id", "n", "component")).alias("best")
    return (members.groupBy("bucket", F.pmod(F.xxhash64("id"), F.lit(hubs)).alias("part")).agg(best)
            .select("bucket", F.col("best.id").alias("hub"), F.col("best.n").alias("hub_n"),
                    F.col("best.component").alias("hub_component")))


def _stars(members: DataFrame, centres: DataFrame, percent: int) -> DataFrame:
    """Pairs of hubs with members of their bucket, unless known to be connected or too unequal in size: ``a``, ``b``."""
    able = 100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")
    return (members.join(centres, "bucket").where((F.col("component") != F.col("hub_component")) & able)
            .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())


def _undecided(members: DataFrame, centres: DataFrame, found: DataFrame) -> DataFrame:
    """Members that were no hubs yet, of buckets in which those lie in several components."""
    hubs = centres.select("bucket", F.col("hub").alias("id"))
    rest = members.join(hubs, ["bucket", "id"], "left_anti").drop("component").join(found, "id", "left")
    rest = stage(rest.withColumn("component", F.coalesce("component", "id")))
    apart = rest.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stage(rest.join(apart.select("bucket"), "bucket"))


def _apart(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of members in different components that may share ``percent`` per cent of their union: ``a``, ``b``.

    Elements have one order for all sets: first those that a single component has, then the rarest. The first element
    that two linked sets share has enough elements from it on in both, so only the early elements of a set are joined,
    and even fewer of the smaller set. Pages of one template mostly share late elements and form no pairs.
    """
    apart = members.select("id", "n", "component").distinct()
    elements = sets.join(apart, "id").select("id", "component", F.explode("elements").alias("element"))
    common = (elements.groupBy("element").agg(F.count("*").alias("uses"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low < high").select("element", "uses"))
    ordered = elements.join(common, "element").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("uses", "element"))).alias("common"))
    early = (ordered.select("id", F.size("common").alias("size"), F.posexplode("common.element").alias("at", "element"))
             .select("id", "element", (F.col("size") - F.col("at")).cast("long").alias("rest")).join(apart, "id"))
    early = stage(early.where(100 * F.col("rest") >= percent * F.col("n")))
    small = early.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("n"))
    large = early.select("element", *[F.col(c).alias(f"large_{c}") for c in ("id", "n", "rest", "component")])
    able = (100 + percent) * F.least("rest", "large_rest") >= percent * (F.col("n") + F.col("large_n"))
    return (small.join(large, "element")
            .where((F.struct("n", "id") < F.struct("large_n", "large_id")) & (F.col("component") != F.col("large_component")) & able)
            .select(F.least("id", "large_id").alias("a"), F.greatest("id", "large_id").alias("b")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` per cent of their union."""
    shared = F.size(F.array_intersect("left", "right")).cast("long")
    union = F.size("left") + F.size("right") - shared
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("elements").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("elements").alias("right")), "b")
            .where(100 * shared >= percent * union).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents linked by similar word sequences.

    A document's set holds its distinct runs of ``width`` words, in lower case; a shorter text is one run. Two
    documents are linked if their sets share at least ``percent`` per cent of their union. One row for every row of
    ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest id reached over links) and ``kept`` (it is that
    id). A text that is null or has no words links with nothing. Rows that repeat an id are one document. A null id
    has no component and is kept.

    Equal sets are one class from the start, so copies never form pairs. Within a bucket, the best connected members
    are its hubs, and only they are paired with the others: as stars, which keeps pairs in proportion to documents
    when thousands are alike. The original of a group of edited copies is such a hub. A later round adds hubs where
    a bucket still holds several components. Members that are apart even then are joined on their rarest elements,
    which finds every link between them. So two linked documents that share a bucket always end in one component.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stage(rows.mapInArrow(lambda batches: _sketches(batches, width),
                                     "id long, n_shingles long, sum1 long, sum2 long, bands array<long>"))
    same = ["sum1", "sum2", "n_shingles"]
    # One class for equal sets; its smallest id stands for it.
    classes = stage(sketches.where("n_shingles > 0 and id is not null").groupBy(*same)
                    .agg(F.min("id").alias("class"), F.any_value("bands").alias("bands")))
    bucketed = classes.select(F.col("class").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stage(bucketed.join(sizes, "bucket"))
    mates = shared.groupBy("id").agg(F.sum("size").alias("mates"))
    members = stage(shared.drop("size").join(mates, "id").withColumn("component", F.col("id")))
    sets = stage(_among(rows, members.select("id").distinct()).dropDuplicates(["id"])
                 .mapInArrow(lambda batches: _shingle_sets(batches, width), "id long, elements array<long>"))

    links, found = None, None
    for hubs in HUBS:
        centres = stage(_hubs(members, hubs))
        new = stage(_confirmed(_stars(members, centres, percent), sets, percent))
        links = new if links is None else links.union(new)
        found = stage(connected_components(links))
        members = _undecided(members, centres, found)
    found = stage(connected_components(links.union(stage(_confirmed(_apart(members, sets, percent), sets, percent)))))
    reached = sketches.join(classes.select(*same, "class"), same, "left")
    reached = reached.join(found.withColumnRenamed("id", "class"), "class", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "class", "id"))
    return reached.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                          F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that ``near_duplicates`` links to one with a smaller id, in its own columns."""
    name = fresh_name(docs, "linked_id")
    found = near_duplicates(docs, width, percent, id_column, text_column)
    linked = found.where("not kept").select(F.col(id_column).alias(name)).distinct()
    return docs.join(linked, docs[id_column] == linked[name], "left_anti")
