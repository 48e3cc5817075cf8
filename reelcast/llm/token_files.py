"""Token ids on disk: Parquet files in id order that allow reading single documents or the metadata alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelcast.llm.tokens import broadcast_tokenizer, checksum

#: Row groups of 32 MB and pages of 256 KB: a reader that wants one document fetches one page of ids. Version 2 pages
#: hold sorted ids and running totals as deltas; token ids repeat a vocabulary, so they are better off as a dictionary.
#: Spark's Parquet writer adds an index of every page's smallest and largest value by itself.
LAYOUT = {
    "compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10), "parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(1 << 20),
    "parquet.enable.dictionary#first": "false", "parquet.enable.dictionary#n_tokens": "false",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every text, put ``end_id`` after it, and write the ids below ``path`` in ascending order of ``id_column``.

    Each file has its ``shard`` number, in the order of ids, and for every document ``first`` (the ids before it in the
    shard), ``n_tokens`` and ``ids``. A null text is empty. Documents without an id come first; rows that repeat an
    id lie side by side.
    """
    encoder = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, ids, bounds in encoder.value.encode(batch.column(1), end_id):
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(np.full(n, shard, np.int32)), pa.array(total + bounds[:-1]),
                    pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view("<i4")))],
                    names=[id_column, "shard", "first", "n_tokens", "ids"])
                total += int(bounds[-1])

    kind = docs.schema[id_column].dataType.simpleString()
    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    (ordered.mapInArrow(encoded, f"`{id_column}` {kind}, shard int, first long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT, **{f"parquet.enable.dictionary#{id_column}": "false"}).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of ``write_token_files``: the id, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    Only columns that are used are read, and a filter on the id skips row groups and pages.
    """
    files = spark.read.parquet(path)
    ends = files.groupBy("shard").agg(F.max(F.col("first") + F.col("n_tokens")).alias("size"))  # one row for each file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    joined = files.join(ends, "shard")
    return joined.select(files.columns[0], (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32`` in place of ``ids``, to compare what was read with what was written."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(batch.num_columns - 1)
            data, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            sums = [checksum(data[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())],
                                             names=[*batch.schema.names[:-1], "ids_crc32"])

    others = [f for f in tokens.schema if f.name != "ids"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return tokens.select(*[f.name for f in others], "ids").mapInArrow(summed, f"{schema}, ids_crc32 long")
