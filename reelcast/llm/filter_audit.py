"""How text filters overlap: what each one removes alone, after others, and in every order they could run in.

Documents arrive as a stream of files. One filter drops copies of a text that a smaller id has, and a smaller id may come later. So
the stream remembers the smallest id of each text, and takes back what it counted for the former holder when that changes.
"""

from __future__ import annotations

import hashlib
import json
import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelcast.llm.common import new_folder
from reelcast.sources.sinks import path_exists

#: Filters in the order of their bits. The last one, for copies, is decided by the stream.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"

#: So many texts share a key of the state on average, by digest. Each takes some 60 bytes there, and a key takes some time.
TEXTS_PER_KEY = 1_000


def faults(text: bytes) -> int:
    """The filters that a UTF-8 text fails by itself, as bits.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: over 3 % capitals. D: a symbol of ``SYMBOLS``.
    """
    words = text.split()  # at the ASCII blanks
    fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
             100 * (len(text) - len(text.translate(None, CAPITALS))) > 3 * len(text.decode()), len(text.translate(None, SYMBOLS)) < len(text))
    return sum(1 << k for k, failed in enumerate(fails) if failed)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, masks = [], []
        for text in batch.column(2).cast(pa.binary()):
            text = text.as_py() or b""
            digests.append(hashlib.sha256(text).digest())
            masks.append(faults(text))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(digests), pa.array(masks, pa.int32())], names=["id", "part", "digest", "mask"])


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the rows of a text together that have a smaller id beside them. They are copies whatever comes later."""
    for batch in batches:
        rows = list(zip(*[c.to_pylist() for c in batch.columns]))
        least: dict[bytes, object] = {}
        for key, digest, *_ in rows:
            if key is not None and (digest not in least or key < least[digest]):
                least[digest] = key
        counts = Counter((digest, mask | COPY if copy else mask, None if copy else pickle.dumps(key), copy or key is None, *rest)
                         for key, digest, mask, *rest in rows for copy in [key is not None and key > least[digest]])
        columns = list(zip(*[(*row, n) for row, n in counts.items()])) or [[]] * 8
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [
            pa.binary(), pa.int32(), pa.binary(), pa.bool_(), pa.string(), pa.bool_(), pa.bool_(), pa.int64()])],
            names=["digest", "mask", "id", "decided", "part", "good", "toxic", "n"])


def _recounted(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counters. The state has each text's smallest id and what was counted for the rows that have it."""
    held = pickle.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    for frame in frames:
        for digest, mask, number, decided, *rest, n in zip(*[frame[c].tolist() for c in ("digest", "mask", "id", "decided", "part", "good", "toxic", "n")]):
            row = (rest[0], mask, *rest[1:])
            if decided:
                changes[row] += n
                continue
            number = pickle.loads(number)
            least, owners = held.get(digest, (None, {}))
            if least is not None and least < number:
                changes[(row[0], mask | COPY, *row[2:])] += n
                continue
            if least is not None and number < least:
                for owner, count in owners.items():
                    changes[owner] -= count
                    changes[(owner[0], owner[1] | COPY, *owner[2:])] += count
                owners = {}
            changes[row] += n
            held[digest] = (number, owners | {row: owners.get(row, 0) + n})
    state.update((pickle.dumps(held),))
    rows = [(*row, n) for row, n in changes.items() if n]
    yield pd.DataFrame(rows, columns=["part", "mask", "good", "toxic", "n"]).astype({"mask": "int32", "good": bool, "toxic": bool, "n": "int64"})


def _keys(spark: SparkSession, path: str, work: str) -> int:
    """How many keys the state has, as counted when the stream began."""
    chosen = f"{work}/keys"
    if not path_exists(spark, chosen):
        spark.read.parquet(path).agg((F.count("*") / TEXTS_PER_KEY).cast("long").alias("keys")).write.parquet(chosen)
    return 1 + spark.read.parquet(chosen).first()["keys"]


def count_faults(spark: SparkSession, path: str, labels: DataFrame, work: str, files_per_batch: int = 10_000, id_column: str = "doc_id",
                 text_column: str = "text", part_column: str = "lang") -> DataFrame:
    """Documents by the filters they fail: ``part``, ``mask`` (bits of ``FILTERS``), ``good``, ``toxic`` and their number ``n``.

    ``path`` is a Parquet file or folder. Its files are read as a stream, ``files_per_batch`` at a time, until none is left; ``work`` is a
    shared folder for the stream's position, state and counters. Called again with the same ``work``, it adds files that are
    new since. ``labels`` has the id column, ``quality`` and ``toxic`` for some documents. A null text is empty, a null part the
    empty string. A document without an id is no copy and makes none; rows that repeat an id are no copies of each other.
    """
    schema = spark.read.parquet(path).schema
    # A pattern can stand for a single file as well as for a folder.
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]")
    kind = schema[id_column].dataType.simpleString()
    judged = (stream.select(id_column, F.coalesce(F.col(part_column).cast("string"), F.lit("")), text_column)
              .mapInArrow(_judged, f"id {kind}, part string, digest binary, mask int"))
    marks = labels.groupBy(F.col(id_column).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = judged.join(marks, "id", "left").select("id", "digest", "mask", "part", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    rows = known.mapInArrow(_combined, "digest binary, mask int, id binary, decided boolean, part string, good boolean, toxic boolean, n long")
    counters = "part string, mask int, good boolean, toxic boolean, n long"
    changes = rows.withColumn("shelf", F.pmod(F.xxhash64("digest"), F.lit(_keys(spark, path, work)))).groupBy("shelf").applyInPandasWithState(
        _recounted, counters, "texts binary", "update", GroupStateTimeout.NoTimeout)

    def keep(batch: DataFrame, number: int) -> None:
        """A batch that is run again after a failure replaces its own counters."""
        (batch.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))
         .write.mode("overwrite").parquet(f"{work}/counters/batch={number}"))

    spark.createDataFrame([], counters).write.mode("overwrite").parquet(f"{work}/counters/batch=-1")
    query = (changes.writeStream.foreachBatch(keep).outputMode("update").option("checkpointLocation", f"{work}/position")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(counters).parquet(f"{work}/counters").groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).where("n != 0")


def compare_orders(counts: DataFrame) -> DataFrame:
    """What each step of each filter order does to the documents of each part, from ``count_faults``.

    Per ``part``, ``filter_order`` and ``step``: documents ``kept`` after the step and ``removed`` by it; ``redundant`` ones, which fail its
    filter but went earlier; ``unique_fails``, which fail no other filter; ``good_lost`` and ``toxic_lost`` among the removed; and
    ``shapley``, what the filter removes summed over all orders. No document, no rows.
    """
    steps = [{"filter_order": "".join(order), "step": k + 1, "own": 1 << FILTERS.index(order[k]),
              "before": sum(1 << FILTERS.index(f) for f in order[:k])} for order in permutations(FILTERS) for k in range(len(order))]
    grid = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, before: int>>")
    masks = counts.groupBy("part", "mask").agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")])
    rows = masks.select("*", F.inline(grid))
    mask, own, before = F.col("mask"), F.col("own"), F.col("before")
    fails, gone = mask.bitwiseAND(own) != 0, mask.bitwiseAND(before) != 0
    total = lambda which, number="n": F.sum(F.when(which, F.col(number)).otherwise(0))
    orders = len(steps) // len(FILTERS)
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(mask == own).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
        # Among the filters that a document fails, each comes first in equally many orders.
        F.sum(F.when(fails, F.col("n") * (orders / F.bit_count("mask"))).otherwise(0)).cast("long").alias("shapley"))


def audit_filters(spark: SparkSession, path: str, labels: DataFrame) -> DataFrame:
    """``compare_orders`` of all documents below ``path``."""
    return compare_orders(count_faults(spark, path, labels, new_folder(spark)))
