"""Document quality from its lines: a linear-chain conditional random field labels every line good or bad.

Only documents have labels, so every line of a labelled document is taught that document's label. How much a line
and its neighbours say is learned from the features; how much lines agree with the next one is learned as
transitions. The probabilities that each line is good are averaged, by number of words, to the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.common import held_out
from reelcast.llm.logistic import fit_logistic, labelled_sample, logistic
from reelcast.llm.words import Words, groups, hash_spans, mix

#: Characters that are counted in each line.
CHARACTERS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!", b".,;:?"]
#: Number of words, mean word length, shares of the characters above, words that repeat the last one, repeated line.
N_FEATURES = 2 + len(CHARACTERS) + 2

#: Documents to learn from, and the most lines one of them may have.
SAMPLE, SAMPLE_LINES = 6_000, 300


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with a word, the number of words in each, and each text's first line and the last one's end.

    A text without words counts as one line of zeros with one word.
    """
    words = Words(texts)
    breaks = np.flatnonzero(words.data[:words.size] == 10) + 1
    starts = np.union1d(breaks[breaks < words.size], words.text_starts[words.text_starts < words.size])
    line = np.searchsorted(starts, words.starts, "right") - 1  # of each word
    counts = np.bincount(line, minlength=len(starts)).astype(float)
    size = np.bincount(line, words.ends - words.starts, len(starts))
    h = words.hashes()
    again = np.zeros(len(h))
    again[1:] = (h[1:] == h[:-1]) & (line[1:] == line[:-1])
    columns = [np.log1p(counts), np.log1p(size / np.maximum(counts, 1))]
    for kind in CHARACTERS:
        flag = np.zeros(256, np.int32)
        flag[list(kind)] = 1
        hits = np.add.reduceat(flag[words.data[:words.size]], starts) if len(starts) else np.zeros(0)
        columns.append(np.sqrt(hits / np.maximum(size, 1)))
    columns.append(np.bincount(line, again, len(starts)) / np.maximum(counts, 1))
    full = np.flatnonzero(counts)
    text = np.searchsorted(words.text_starts, starts[full], "right") - 1
    # Where a line's first word starts and its last word ends.
    first = np.searchsorted(line, full)
    last = np.searchsorted(line, full, "right") - 1
    key = mix(hash_spans(words.data, words.starts[first], words.ends[last]) + text.astype(np.uint64))
    repeated = np.ones(len(full))
    repeated[np.unique(key, return_index=True)[1]] = 0
    x = np.column_stack([*[c[full] for c in columns], repeated]) if len(full) else np.zeros((0, N_FEATURES))

    lines = np.bincount(text, minlength=len(texts))
    bare = np.flatnonzero(lines == 0)
    at = np.searchsorted(text, bare)
    return (np.insert(x, at, 0, axis=0), np.insert(counts[full], at, 1),
            np.concatenate(([0], np.cumsum(np.maximum(lines, 1)))))


def with_neighbours(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it, which are zero at a text's ends."""
    before, after = np.roll(x, 1, axis=0), np.roll(x, -1, axis=0)
    before[bounds[:-1]], after[bounds[1:] - 1] = 0, 0
    return np.column_stack([x, before, after, np.ones(len(x))])


def marginals(scores: np.ndarray, moves: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward over all texts at once, a line of each at a time.

    ``scores`` is how much better good fits each line than bad, ``moves`` what each pair of neighbouring labels adds.
    Gives the probability that each line is good, and the expected number of each pair of labels.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    fit = np.column_stack([np.zeros(len(scores)), scores])
    ahead, back = np.zeros_like(fit), np.zeros_like(fit)
    live = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right") if len(lengths) else []
    for t, n in enumerate(live):
        at = starts[:n] + t
        ahead[at] = fit[at]
        if t:
            last = ahead[at - 1]
            ahead[at] += np.logaddexp(last[:, :1] + moves[0], last[:, 1:] + moves[1])
            ahead[at] -= ahead[at].max(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(live) - 2, -1, -1):
        at = starts[:live[t + 1]] + t
        after = back[at + 1] + fit[at + 1]
        back[at] = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
        back[at] -= back[at].max(axis=1, keepdims=True)
        joint = ahead[at][:, :, None] + moves + after[:, None, :]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    both = ahead + back
    return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -50, 50))), pairs


def fit_field(x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int = 250, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of neighbouring labels that make the given labels of whole texts likeliest."""
    lengths = np.diff(bounds)
    y = np.repeat(labels, lengths).astype(float)
    seen = np.diag([(lengths[labels == k] - 1).sum() for k in (0, 1)]).astype(float)
    w, moves = np.zeros(x.shape[1]), np.zeros((2, 2))
    # Lines weigh less in longer texts, so that each text counts alike.
    share = np.repeat(1 / lengths, lengths)
    rate, slopes, squares = 0.1, np.zeros(len(w) + 4), np.zeros(len(w) + 4)
    for step in range(1, steps + 1):
        p, pairs = marginals(x @ w, moves, bounds)
        slope = np.concatenate([x.T @ ((p - y) * share) / len(labels) + decay * w,
                                ((pairs - seen) / max(1, len(y)) + 0.05 * moves).ravel()])
        slopes, squares = 0.9 * slopes + 0.1 * slope, 0.99 * squares + 0.01 * slope ** 2
        move = rate * (slopes / (1 - 0.9 ** step)) / (np.sqrt(squares / (1 - 0.99 ** step)) + 1e-8)
        w, moves = w - move[:-4], moves - move[-4:].reshape(2, 2)
    return w, moves


def _evidence(x: np.ndarray, counts: np.ndarray, bounds: np.ndarray, w: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The mean probability of a text's lines, weighted by words, as log odds."""
    good, _ = marginals(x @ w, moves, bounds)
    mean = np.add.reduceat(good * counts, bounds[:-1]) / np.add.reduceat(counts, bounds[:-1])
    mean = np.clip(mean, 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))[:, None]


def fit_line_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple:
    """Learn from at most ``SAMPLE`` labelled documents of at most ``SAMPLE_LINES`` lines. None are held-out ones.

    Gives what ``score_line_quality`` takes. Without labels, every document scores one half.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in groups(batch.column(1)):
                x, counts, bounds = line_features(texts)
                short = np.flatnonzero(np.diff(bounds) <= SAMPLE_LINES)
                yield pa.RecordBatch.from_pydict({
                    "label": batch.column(2).slice(first, len(texts)).take(pa.array(short)),
                    "lines": pa.array([x[bounds[k]:bounds[k + 1]].astype(np.float32).tobytes() for k in short], pa.binary()),
                    "counts": pa.array([counts[bounds[k]:bounds[k + 1]].tobytes() for k in short], pa.binary())})

    sample = labelled_sample(docs, labels, "quality", SAMPLE, id_column, text_column)
    rows = sample.select("id", "text", "label").mapInArrow(read, "label int, lines binary, counts binary").collect()
    y = np.array([r.label for r in rows])
    if len(set(y.tolist())) < 2:
        return np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2)), np.zeros(2)
    counts = [np.frombuffer(r.counts) for r in rows]
    bounds = np.concatenate(([0], np.cumsum([len(c) for c in counts])))
    x = np.concatenate([np.frombuffer(r.lines, np.float32).reshape(-1, N_FEATURES) for r in rows]).astype(float)
    x = with_neighbours(x, bounds)
    w, moves = fit_field(x, bounds, y)
    return w, moves, fit_logistic(_evidence(x, np.concatenate(counts), bounds, w, moves), y, np.array([1.0, 0.0]))


def score_line_quality(docs: DataFrame, model: tuple, threshold: float = 0.3, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Score whole texts: the id, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    A null text is empty; a text without words is scored as one empty line. Rows that repeat are scored alike.
    """
    w, moves, scale = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in groups(batch.column(1)):
                x, counts, bounds = line_features(texts)
                found = logistic(_evidence(with_neighbours(x, bounds), counts, bounds, w, moves), scale)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(found)], names=[id_column, "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    scored = docs.select(id_column, text_column).mapInArrow(score, f"`{id_column}` {kind}, score double")
    return scored.select(id_column, held_out(id_column).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, model: tuple, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that score below ``threshold``, in its own columns and without moving a row."""
    w, moves, scale = model
    place = docs.columns.index(text_column)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in groups(batch.column(place)):
                x, counts, bounds = line_features(texts)
                found = logistic(_evidence(with_neighbours(x, bounds), counts, bounds, w, moves), scale)
                yield batch.slice(first, len(texts)).filter(pa.array(found >= threshold))

    return docs.mapInArrow(good, docs.schema)
