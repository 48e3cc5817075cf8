"""Token ids of whole texts with the tokenizers library, remembering the words that were encoded before."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from reelcast.llm.words import groups, hash_spans

# A byte-level BPE splits a text before white space that follows something else, and between a letter and a point or
# comma. What lies between two such places has the same ids by itself as within its text. Places are looked for
# after ASCII and accented Latin letters (two bytes, the first of them C3); a text in another script has fewer.
_BLANK, _INK, _LETTER, _STOP = (np.zeros(256, bool) for _ in range(4))
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_INK[:0x80] = ~_BLANK[:0x80]
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_STOP[[ord("."), ord(",")]] = True
_LATIN = 0xC3
_TIMES, _DIVIDED = 0x97, 0xB7  # the two signs among the accented letters

_BREAK = re.compile(rb"(?<=[!-~])[ \n]")
_SLICE = 4 << 20
_LINE_FEED = 198


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of token ids as little-endian 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _parts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where each part of the joined texts starts."""
    last, latin = data[1:-1], data[:-2] == _LATIN
    solid = _INK[last] | latin
    letter = _LETTER[last] | (latin & (last != _TIMES) & (last != _DIVIDED))
    cuts = np.zeros(len(data), bool)
    cuts[2:] = (_BLANK[data[2:]] & solid) | (_STOP[data[2:]] & letter)
    cuts[text_starts] = True
    return np.flatnonzero(cuts)


class Encoder:
    """Encodes texts to token ids. Words are looked up by a 64-bit hash before the tokenizer is asked.

    Special tokens that stand in a text get their own ids, as the library has it by default. About ``memory`` words are remembered between calls, and texts are taken in groups of ten bytes for each of them.
    """

    def __init__(self, model: str, memory: int = 400_000):
        self.model, self.memory = model, memory
        self.tokenizer, self.known = None, {}

    def __getstate__(self):
        return {"model": self.model, "memory": self.memory, "tokenizer": None, "known": {}}

    def _learn(self, parts: dict[int, str]) -> None:
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
            from tokenizers import Tokenizer
            self.tokenizer = Tokenizer.from_str(self.model)
            self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Words led by one space are encoded in one call, with line feeds between them. A special token cuts a text in its own way.
        plain = {h: p for h, p in parts.items() if p[0] == " " and not p[1:2].isspace() and "\n" not in p and not any(t in p for t in self.special)}
        if plain:
            text = "\n".join(plain.values())
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = [*(4 * np.flatnonzero(ids == _LINE_FEED)).tolist(), 4 * len(ids)]
            ids, start = ids.tobytes(), 0
            for h, end in zip(plain, ends, strict=True):
                self.known[h] = ids[start:end]
                start = end + 4
        for h, part in parts.items():
            if h not in plain:
                self.known[h] = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids start and the last one's end."""
        joined = b"".join([*texts, b"\0" * 8])
        data, size = np.frombuffer(joined, np.uint8), len(joined) - 8
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        if not size:
            return np.zeros(0, "<u4"), np.zeros(len(bounds), np.int64)
        starts = _parts(data[:size], bounds[:-1][bounds[:-1] < size])
        ends = np.append(starts[1:], size)
        distinct, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > self.memory:
            self.known.clear()
        hashes = distinct.tolist()
        new = [k for k, h in enumerate(hashes) if h not in self.known]
        at = first[new]
        self._learn({hashes[k]: joined[a:b].decode() for k, a, b in zip(new, starts[at].tolist(), ends[at].tolist())})
        blocks = list(map(self.known.__getitem__, hashes))
        lengths = np.fromiter(map(len, blocks), np.int32, len(blocks)) // 4  # small numbers, since there is one for each id
        pool, heads = np.frombuffer(b"".join(blocks), "<u4"), np.cumsum(lengths, dtype=np.int32) - lengths
        each = lengths[which]
        done = np.concatenate(([0], np.cumsum(each, dtype=np.int32))).astype(np.int32)
        at = np.repeat(heads[which] - done[:-1], each)
        at += np.arange(done[-1], dtype=np.int32)
        ids = pool[at]
        return ids, done[np.searchsorted(starts, bounds)].astype(np.int64)

    def encode(self, column: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The ids of a column's texts with ``end_id`` after each, in groups. Null is empty.

        A group is the position of its first text, all its ids, and where each text's ids start and the last one's end.
        """
        for first, texts in groups(column, 10 * self.memory):
            if len(texts[0]) > 2 * _SLICE:  # a text of this length is a group of its own
                text, cuts = texts[0], [0]
                while len(text) - cuts[-1] > _SLICE and (cut := _BREAK.search(text, cuts[-1] + _SLICE)):
                    cuts.append(cut.start())
                ids = np.concatenate([self._encode([text[a:b]])[0] for a, b in zip(cuts, [*cuts[1:], len(text)])])
                bounds = np.array([0, len(ids)])
            else:
                ids, bounds = self._encode(texts)
            yield first, np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def broadcast_tokenizer(spark: SparkSession, path: str | None = None, memory: int = 400_000):
    """The tokenizer file, read once on the driver, as an encoder for tasks.

    Without a path, it is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Encoder(file.read(), memory))
