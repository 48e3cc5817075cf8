"""Passages of at least 50 words that repeat anywhere in a text, within a line or across lines.

Hashing every run of 50 words would write many times the input. So runs are first told apart by a sample of their
content: a run's anchor is the smallest hash among its stretches of 19 words. Equal runs have equal anchors, and
neighbouring runs mostly share theirs, so a stretch of text with one anchor is one row. Where such a stretch repeats as
a whole, all of it is known to repeat. Only stretches that share an anchor and differ elsewhere are compared run by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.common import fresh_name, stage
from reelcast.llm.words import Words, groups, mix

#: Words in a run, and in the stretches whose smallest hash is its anchor: each run has 32 of them.
LEAST, STRETCH = 50, 19


def hashes_of_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, put together from runs of 1, 2, 4, ... words."""
    count, out, done, width = len(words) - size + 1, None, 0, 1
    while size:
        if size & 1:
            part = words[done:done + count]
            out, done = part if out is None else mix(mix(out) + part), done + width
        size >>= 1
        if size:
            words, width = mix(mix(words[:-width]) + words[width:]), 2 * width
    return out


def anchored_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Every run of ``LEAST`` words: its text, its first word in that text, its anchor, its hash, and whether it ends in its anchor."""
    words = Words(texts)
    if len(words.starts) < LEAST:
        return *(np.zeros(0, np.int64),) * 2, *(np.zeros(0, np.uint64),) * 2, np.zeros(0, bool)
    hashes = words.hashes()
    anchor = stretches = hashes_of_runs(hashes, STRETCH)
    for step in (1, 2, 4, 8, 16):
        anchor = np.minimum(anchor[:-step], anchor[step:])
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    whole = np.flatnonzero(text[:len(anchor)] == text[LEAST - 1:])
    text = text[whole]
    return text, whole - words.bounds[text], anchor[whole], hashes_of_runs(hashes, LEAST)[whole], (anchor == stretches[LEAST - STRETCH:])[whole]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive runs with one anchor, at most ``LEAST`` of them, so that the first and last hold all their words."""
    for batch in batches:
        for start, texts in groups(batch.column(1)):
            text, word, anchor, run, ends = anchored_runs(texts)
            if not len(text):
                continue
            opens = np.ones(len(text), bool)
            opens[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            since = np.arange(len(text)) - np.maximum.accumulate(np.where(opens, np.arange(len(text)), 0))
            first = np.flatnonzero(since % LEAST == 0)
            last = np.append(first[1:], len(text)) - 1
            content = mix(mix(run[first]) + run[last]) + (last - first).astype(np.uint64)
            # Equal runs within one row: then the anchor enters a run at its end while the run before it has it too.
            looped = np.logical_or.reduceat(ends & ~opens, first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(start + text[first])), pa.array(word[first], pa.int32()), pa.array(word[last], pa.int32()),
                 pa.array(anchor[first].view(np.int64)), pa.array(content.view(np.int64)), pa.array(looped)],
                names=["id", "first", "last", "anchor", "content", "looped"])


def _single_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of the wanted stretches of each text, one by one."""
    for batch in batches:
        for start, texts in groups(batch.column(1)):
            text, word, anchor, run, _ = anchored_runs(texts)
            bounds = np.searchsorted(text, np.arange(len(texts) + 1))
            picked = [np.arange(s["first"], s["last"] + 1) + bounds[k]
                      for k in range(len(texts)) for s in batch.column(2)[start + k].as_py()]
            at = np.concatenate([np.zeros(0, np.int64), *picked])
            at = at[at < len(text)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(start + text[at])), pa.array(word[at], pa.int32()),
                 pa.array(anchor[at].view(np.int64)), pa.array(run[at].view(np.int64))], names=["id", "first", "anchor", "content"])


def _later(rows: DataFrame, origins: DataFrame) -> DataFrame:
    """Rows whose content stands further up or in a document with a smaller id."""
    return rows.join(origins, ["anchor", "content"]).where(F.struct("id", "first") > F.struct("origin.id", "origin.first"))


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Words that belong to a later copy of a run of ``LEAST`` words: ``id``, ``first``, ``end`` (word numbers from 0, end excluded).

    Stretches may overlap. Null texts, shorter texts and documents without an id have none. ``docs`` is read twice.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    stretches = stage(rows.mapInArrow(_stretches, f"id {kind}, first int, last int, anchor long, content long, looped boolean"))
    contents = stage(stretches.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "first", "last")).alias("origin"), F.max("looped").alias("looped")))
    whole = _later(stretches, contents.where("n > 1").select("anchor", "content", "origin"))

    # Of stretches that are equal as a whole, the first stands for all.
    unlike = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.max("looped").alias("loops")).where("contents > 1 or loops")
    wanted = (contents.join(unlike, "anchor", "left_semi").groupBy(F.col("origin.id").alias("id"))
              .agg(F.collect_list(F.struct("origin.first", "origin.last")).alias("stretches")))  # at most one per word of the text
    single = stage(rows.join(wanted, "id").select("id", "text", "stretches")
                   .mapInArrow(_single_runs, f"id {kind}, first int, anchor long, content long"))
    origins = single.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("id", "first")).alias("origin")).where("n > 1")
    return (whole.select("id", "first", (F.col("last") + LEAST).alias("end"))
            .union(_later(single, origins.drop("n")).select("id", "first", (F.col("first") + LEAST).alias("end"))))


def _without(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
    """Texts without the given words and lines, and how many words and lines were given. Cuts may overlap."""
    out = []
    for text, spans in zip(texts, cuts):
        if text is None or spans is None:
            out.append((text, 0, 0))
            continue
        data = text.encode()
        words = Words([data])
        lines = np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1)
        gone, n_lines, stretches = np.zeros(len(words.starts) + 1, np.int64), 0, []
        for first, end, whole_lines in ((s["first"], s["end"], s["lines"]) for s in spans):
            if not whole_lines:
                gone[first] += 1
                gone[min(end, len(words.starts))] -= 1
            elif end < len(lines):
                stretches.append((lines[first], lines[end]))
            else:
                stretches.append((max(lines[first] - 1, 0), len(data)))  # the line end before the last lines goes with them
            n_lines += (end - first) * whole_lines
        gone = np.cumsum(gone) > 0
        turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        stretches += [(words.starts[a], words.ends[b - 1]) for a, b in zip(turns[::2], turns[1::2])]
        kept, at = [], 0
        for start, end in sorted(stretches):
            kept.append(data[at:max(at, start)])
            at = max(at, end)
        out.append((b"".join([*kept, data[at:]]).decode(), int(gone.sum()), n_lines))
    return pd.DataFrame(out, columns=["text", "words", "lines"])


def drop_repeated_runs(docs: DataFrame, lines: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the words of ``repeated_runs``, and how many each document lost in ``n_removed_words``.

    ``lines`` names lines that shall go as well, as ``line_windows.repeated_spans`` finds them in the same ``docs``; they are
    counted in ``n_removed_lines``. The first copy of a passage stays, and so do the blanks around words that go. Null texts
    and null ids are left as they are. Rows that repeat an id lose the same words. Columns named like the counts are replaced.
    """
    key, cuts, cut = (fresh_name(docs, name) for name in ("cut_id", "cuts", "cut"))
    found = repeated_runs(docs, id_column, text_column).withColumn("lines", F.lit(False))
    if lines is not None:
        found = found.union(lines.select("id", "first", F.col("last") + 1, F.lit(True)))
    # Written first, so that what was shuffled to find passages is gone before the texts are.
    found = stage(found.groupBy(F.col("id").alias(key)).agg(F.collect_list(F.struct("first", "end", "lines")).alias(cuts)))
    joined = docs.join(found, docs[id_column] == F.col(key), "left")
    without = F.pandas_udf(_without, "text string, words int, lines int")
    touched = joined.withColumn(cut, without(F.when(F.col(cuts).isNotNull(), F.col(text_column)), F.col(cuts)))
    text = F.when(F.col(cuts).isNull(), F.col(text_column)).otherwise(F.col(f"{cut}.text"))
    counts = {"n_removed_words": "words"} | ({} if lines is None else {"n_removed_lines": "lines"})
    return touched.select(*[text.alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns if c not in counts],
                          *[F.coalesce(f"{cut}.{kind}", F.lit(0)).alias(c) for c, kind in counts.items()])
