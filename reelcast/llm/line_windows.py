"""Passages that repeat, within a document or across the corpus, by overlapping windows of three lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelcast.llm.common import fresh_name, stage
from reelcast.llm.words import groups, mix


def _line_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash every three consecutive lines that are not blank. Blanks around a line do not count."""
    for batch in batches:
        for first, texts in groups(batch.column(1)):
            row, starts, ends, high, low = [], [], [], [], []
            for k, text in enumerate(texts):
                lines = [(n, bare) for n, line in enumerate(text.split(b"\n")) if (bare := line.strip())]
                if len(lines) < 3:
                    continue
                at = np.array([n for n, _ in lines])
                digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(line) for _, line in lines), "<u8").reshape(-1, 2)
                window = mix(mix(mix(digests[:-2]) + digests[1:-1]) + digests[2:]).view(np.int64)
                row.append(np.full(len(window), first + k))
                starts.append(at[:-2]), ends.append(at[2:]), high.append(window[:, 0]), low.append(window[:, 1])
            if row:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(row))), pa.array(np.concatenate(starts), pa.int32()),
                     pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(high)), pa.array(np.concatenate(low))],
                    names=["id", "first", "last", "high", "low"])


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines that repeat an earlier passage: ``id``, ``first``, ``last`` (line numbers from 0), merged and disjoint.

    Earlier means in a document with a smaller id, or further up in the same one. Documents without an id have none.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), text_column)
    windows = stage(rows.mapInArrow(_line_windows, f"id {docs.schema[id_column].dataType.simpleString()}, first int, last int, "
                                                   "high long, low long"))
    repeated = stage(windows.groupBy("high", "low").agg(F.count("*").alias("n"), F.min(F.struct("id", "first")).alias("origin"))
                     .where("n > 1"))
    later = windows.join(repeated, ["high", "low"]).where(F.struct("id", "first") > F.col("origin")).select("id", "first", "last")
    # One document's windows in order: a new span starts where no earlier window reaches.
    order = Window.partitionBy("id").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = later.withColumn("opens", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1)))
    spans = spans.withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           count_column: str = "n_removed_lines") -> DataFrame:
    """``docs`` without the lines of ``repeated_spans``, and how many each document lost in ``count_column``.

    The first occurrence of every line stays somewhere, so a passage repeated in a row shrinks to its first copy. Texts of
    fewer than three lines, null texts and null ids are left as they are. Rows that repeat an id lose the same lines.
    """
    key, cuts = fresh_name(docs, "cut_id"), fresh_name(docs, "cuts")
    found = repeated_spans(docs, id_column, text_column).groupBy(F.col("id").alias(key)).agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias(cuts))  # at most a third of the text's lines
    joined = docs.join(found, docs[id_column] == F.col(key), "left")

    def rest(lines):
        """The stretches between the cuts."""
        start = lambda i: F.when(i == 0, 0).otherwise(F.get(cuts, i - 1)["last"] + 1)
        end = lambda i: F.coalesce(F.get(cuts, i)["first"], F.size(lines))
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(cuts)), lambda i: F.slice(lines, start(i) + 1, end(i) - start(i))))

    lines = F.transform(F.array(F.split(text_column, "\n")), rest)  # split once a text, not once a stretch
    text = F.when(F.col(cuts).isNull(), F.col(text_column)).otherwise(F.array_join(lines[0], "\n"))
    lost = F.aggregate(cuts, F.lit(0), lambda n, c: n + c["last"] - c["first"] + 1)
    return joined.select(*[text.alias(c) if c == text_column else docs[c] for c in docs.columns],
                         F.coalesce(lost, F.lit(0)).alias(count_column))
