"""Token ids for whole Arrow batches, encoding each distinct piece of text once.

Words repeat, so a text is cut at places no token ever crosses: before white
space that follows a visible character, and between a letter and the ASCII
punctuation after it. Only pieces not met before go through the tokenizer; the
ids are those of the whole texts.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np
import pyarrow as pa

from valuelens.llm.text import WHITE, Texts

#: Two-byte characters (lead byte, second byte) that are letters, in lower case too.
_LETTER = np.zeros((256, 256), dtype=bool)
for _code in range(0x80, 0x800):
    _LETTER[0xC0 | _code >> 6, 0x80 | _code & 63] = all(
        unicodedata.category(c)[0] == "L" for c in chr(_code) + chr(_code).lower())
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
_SLICE = 8 << 20


def _cuts(texts: Texts) -> np.ndarray:
    """Bounds of pieces that can be encoded apart from each other."""
    data, cut = texts.data, np.zeros(len(texts.data) + 1, dtype=bool)
    if len(data) > 1:
        before = data[:-1]
        letter = _ALNUM[before]
        letter[1:] |= _LETTER[data[:-2], data[1:-1]]
        cut[1:-1] = (letter | _MARK[before]) & WHITE[data[1:]] | letter & _MARK[data[1:]]
    cut[texts.bounds] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts with a tokenizer file, remembering up to ``memory`` pieces.

    Strings of special tokens in a text count as ordinary text. Null texts
    count as empty.
    """

    def __init__(self, path: str, memory: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._memory = memory
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(1 << 20, dtype=np.uint32)
        self._ends = np.zeros(1 << 16, dtype=np.int64)

    def _learn(self, pieces: list[str]) -> None:
        batches = [pieces[i:i + 1000] for i in range(0, len(pieces), 1000)]
        for batch in batches:
            found = self._tokenizer.encode_batch([batch], is_pretokenized=True,
                                                 add_special_tokens=False)[0]
            counts = np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(batch))
            n, used = len(self._known), self._ends[len(self._known) - 1] if self._known else 0
            while n + len(batch) > len(self._ends):
                self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
            while used + len(found.ids) > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
            self._ids[used:used + len(found.ids)] = found.ids
            self._ends[n:n + len(batch)] = used + np.cumsum(counts)
            self._known.update(zip(batch, range(n, n + len(batch))))

    def _slice(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        bounds = _cuts(texts)
        pieces = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(texts.data)))
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self._known) + len(distinct) > self._memory:
            self._forget()
        self._learn([p for p in distinct if p not in self._known])
        entry = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))
        ends = self._ends[entry]
        starts = np.where(entry > 0, self._ends[entry - 1], 0)
        code = pieces.indices.to_numpy()
        sizes = (ends - starts)[code]
        after = np.concatenate([[0], np.cumsum(sizes)])
        place = np.repeat(starts[code] - after[:-1], sizes) + np.arange(after[-1])
        return self._ids[place], after[np.searchsorted(bounds, texts.bounds)]

    def encode(self, column: pa.Array | pa.ChunkedArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts behind each other, ``end_id`` after each text, and their bounds."""
        texts = Texts.of(column)
        n, at, ids, sizes = len(texts.bounds) - 1, 0, [], []
        while at < n:
            to = max(at + 1, int(np.searchsorted(texts.bounds, texts.bounds[at] + _SLICE, "right")) - 1)
            to = min(to, n)
            part = texts.bounds[at:to + 1]
            found, bounds = self._slice(Texts(texts.data[part[0]:part[-1]], part - part[0]))
            ids.append(np.insert(found, bounds[1:], np.uint32(end_id)))
            sizes.append(np.diff(bounds) + 1)
            at = to
        if not ids:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder of a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
