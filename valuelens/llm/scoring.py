"""Language-model scores of documents from a lattice of subwords.

The vocabulary of an existing tokenizer gives the subwords. Their scores are
log probabilities learned from how the training documents' distinct words split
into them. A forward recursion in log space sums over every way to cut a word
into subwords; a word of the training documents has one more way, the uncut
word, scored by its frequency. A document's probability is the product over its
words and one end mark. A plain word-frequency score is worked out beside it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.repeats import ASK, bucket_bounds, message, messages
from valuelens.llm.staging import stage
from valuelens.llm.text import Texts, Words, hash_words, split_words

_MESSAGE = "block int, bucket int, kind int, a binary, b binary, c binary, d binary"
#: What a row of counts holds: a block's word counts, totals, the subword counts of a bucket's words.
COUNTS, TOTALS, SUBWORDS = 1, 2, 3
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WIDTHS = [6, 8, 10, 12, 16, 20, 24, 32]


class Vocabulary:
    """The subwords of a sentencepiece model as bytes, a space marking the start of a word."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        known: dict[bytes, int] = {}
        self.number = np.zeros(self.model.vocab_size(), dtype=np.int64)  # of each id's bytes
        for i in range(self.model.vocab_size()):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                data = bytes([int(piece[3:5], 16)])
            elif self.model.is_control(i) or self.model.is_unknown(i):
                data = b""
            else:
                data = piece.replace("▁", " ").encode()
            self.number[i] = known.setdefault(data, len(known))
        self.pieces = list(known)

    def counts(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each subword occurs when every word is split as the model splits it."""
        out = np.zeros(len(self.pieces))
        for at in range(0, len(words), 20_000):
            ids = self.model.encode(words[at:at + 20_000], num_threads=1)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for x in ids for i in x), np.int64, sizes.sum())
            out += np.bincount(self.number[flat], np.repeat(weights[at:at + 20_000], sizes), len(out))
        return out


_VOCABULARIES: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """This worker's copy of a vocabulary."""
    if path not in _VOCABULARIES:
        _VOCABULARIES[path] = Vocabulary(path)
    return _VOCABULARIES[path]


class Lattice:
    """Word probabilities, summed over all segmentations into scored subwords."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        by_size: dict[int, list[tuple[int, float]]] = {}
        for piece, score in zip(pieces, scores.tolist()):
            if piece and b" " not in piece[1:]:
                value = 0
                for byte in piece:
                    value = (value * int(_STEP) + byte + 1) % 2**64
                by_size.setdefault(len(piece), []).append((value, score))
        self._tables = {}
        for size, rows in sorted(by_size.items()):
            rows.sort()
            self._tables[size] = (np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows]))

    def _forward(self, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log probabilities of the rows of ``text``, each ``sizes`` bytes long and padded with zeros."""
        n, width = text.shape
        total = np.full((width + 1, n), -np.inf)
        total[0] = 0
        scores, value = {}, np.zeros((width, n), np.uint64)
        columns = text.T.astype(np.uint64) + np.uint64(1)
        for size in range(1, min(width, max(self._tables)) + 1):
            value = value[:width - size + 1] * _STEP + columns[size - 1:]
            if size in self._tables:
                keys, known = self._tables[size]
                at = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
                scores[size] = np.where(keys[at] == value, known[at], -np.inf)
        with np.errstate(invalid="ignore"):
            for end in range(1, width + 1):
                ways = [total[end - size] + s[end - size] for size, s in scores.items() if size <= end]
                most = np.maximum.reduce(ways)
                safe = np.where(np.isfinite(most), most, 0)
                total[end] = np.log(sum(np.exp(w - safe) for w in ways)) + safe
        return total[sizes, np.arange(n)]

    def score(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log probability of each word ``data[start:end]`` after a word start."""
        sizes, out = ends - starts, np.empty(len(starts))
        order = np.argsort(sizes, kind="stable")
        at = 0
        while at < len(order):
            size = int(sizes[order[at]])
            width = next((w for w in _WIDTHS if w >= size), size * 5 // 4)
            to = min(int(np.searchsorted(sizes[order], width, "right")), at + max(1, (1 << 20) // width))
            rows = order[at:to]
            place = np.arange(width)
            text = np.zeros((len(rows), width + 1), np.uint8)
            text[:, 0] = 32
            text[:, 1:] = np.where(place < sizes[rows, None],
                                   data[np.minimum(starts[rows, None] + place, len(data) - 1)], 0)
            with np.errstate(divide="ignore"):
                out[rows] = self._forward(text, sizes[rows] + 1)
            at = to
        return out


def _distinct_words(table: pa.Table) -> tuple[Texts, Words, np.ndarray, np.ndarray, np.ndarray]:
    """A block's words: distinct hashes, each one's first place, and every word's distinct number."""
    texts = Texts.of(table["text"], lower=True)
    words = split_words(texts)
    keys, first, code = np.unique(hash_words(texts, words), return_index=True, return_inverse=True)
    return texts, words, keys, first, code


def score_documents(docs: DataFrame, vocabulary_path: str, block_bytes: int = 4 << 20) -> DataFrame:
    """Per document, its log10 probability under a subword model learned from the rows with ``train``.

    A-Z count as a-z; tokens are runs of characters other than ASCII white
    space, then one end mark per document. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens that training documents have), ``train_tokens`` (all of
    theirs), ``base_score`` (add-one word frequencies) and ``score``. A null or
    empty text is an end mark alone; a null ``train`` is false. Without training
    documents every subword is equally likely. ``doc_id`` must be unique.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // block_bytes))
    blocks = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("block"),
                         F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.coalesce("train", F.lit(False)).alias("train"))

    def ask(table: pa.Table) -> pa.Table:
        texts, words, keys, first, code = _distinct_words(table)
        block = table["block"][0].as_py()
        train = table["train"].to_numpy()
        count = np.bincount(code, train[words.owner()], len(keys)).astype(np.int64)
        at, data = bucket_bounds(keys, n), texts.data.tobytes()
        # Training words go along, so that each is split once, however many blocks have it.
        starts, ends = words.starts[first], np.where(count > 0, words.ends[first], words.starts[first])
        rows = [message(block, i, ASK, keys[a:b], count[a:b], (ends - starts)[a:b].astype(np.int32), np.frombuffer(
            b"".join([data[x:y] for x, y in zip(starts[a:b].tolist(), ends[a:b].tolist())]), np.uint8))
            for i, (a, b) in enumerate(zip(at, at[1:])) if b > a]
        return messages(rows + [message(block, block, TOTALS, np.array([0, 0, train.sum()], np.int64))])

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        asked = [r for r in rows if r["kind"] == ASK]
        done = [tuple(r.values()) for r in rows if r["kind"] != ASK]
        if asked:
            keys = [np.frombuffer(r["a"], np.uint64) for r in asked]
            _, code = np.unique(np.concatenate(keys), return_inverse=True)
            count = np.bincount(code, np.frombuffer(b"".join(r["b"] for r in asked), np.int64)).astype(np.int64)
            at = np.cumsum([0, *map(len, keys)])
            done += [message(r["block"], r["bucket"], COUNTS, count[code[a:b]]) for r, a, b in zip(asked, at, at[1:])]
            done.append(message(-1, asked[0]["bucket"], TOTALS, np.array([count.sum(), np.count_nonzero(count), 0])))
            size, data = np.frombuffer(b"".join(r["c"] for r in asked), np.int32), b"".join(r["d"] for r in asked)
            end, told = np.cumsum(size, dtype=np.int64), np.flatnonzero(size)
            one = told[np.unique(code[told], return_index=True)[1]]
            strings = [data[a:b].decode() for a, b in zip((end - size)[one].tolist(), end[one].tolist())]
            pieces = vocabulary(vocabulary_path).counts(strings, np.ones(len(strings)))
            used = np.flatnonzero(pieces)
            done.append(message(-1, asked[0]["bucket"], SUBWORDS, used, pieces[used].astype(np.int64)))
        return messages(done)

    counts = stage(blocks.groupBy("block").applyInArrow(ask, _MESSAGE).groupBy("bucket").applyInArrow(answer, _MESSAGE),
                   "word-counts")

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["kind"] == TOTALS:
                    number, value = np.array([-3, -2, -1]), np.frombuffer(row["a"], np.int64)
                else:
                    number, value = (np.frombuffer(row[c], np.int64) for c in "ab")
                yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(value)], ["number", "value"])

    # One row per subword of the vocabulary and three totals, whatever the corpus.
    sums = {r["number"]: r["value"] for r in counts.where(F.col("kind") != COUNTS)
            .mapInArrow(totals, "number long, value long")
            .groupBy("number").agg(F.sum("value").alias("value")).collect()}
    ends = sums.get(-1, 0)
    train_tokens, distinct = sums.get(-3, 0) + ends, sums.get(-2, 0) + (ends > 0)
    learned = {k: v for k, v in sums.items() if k >= 0}
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, words, keys, first, code = _distinct_words(table)
        rows = sorted((r["bucket"], r["a"]) for r in answers.to_pylist() if r["kind"] == COUNTS)
        count = np.frombuffer(b"".join(data for _, data in rows), np.int64)
        pieces = vocabulary(vocabulary_path).pieces
        weight = np.ones(len(pieces))
        weight[list(shared.value)] += list(shared.value.values())
        lattice = Lattice(pieces, np.log(weight / weight.sum()))
        word = lattice.score(texts.data, words.starts[first], words.ends[first]) if len(first) else np.zeros(0)
        # As often as a training word was new, the next word is spelled from subwords.
        mass = np.log(train_tokens + distinct + 1)
        with np.errstate(divide="ignore"):
            word = np.logaddexp(np.log(count) - mass, word + np.log(distinct + 1) - mass)
        owner, size = words.owner(), len(table)
        every = np.log10(train_tokens + distinct + 1)
        base = np.bincount(owner, np.log10(count + 1.0)[code] - every, size) + np.log10(ends + 1) - every
        score = (np.bincount(owner, word[code], size) + np.log(max(ends, 1)) - mass) / np.log(10)
        known = np.bincount(owner, (count > 0)[code], size).astype(np.int64) + (ends > 0)
        return pa.table({"doc_id": table["doc_id"], "n_tokens": words.counts.astype(np.int64) + 1, "n_known": known,
                         "train_tokens": np.full(size, train_tokens), "base_score": base, "score": score})

    return (blocks.groupBy("block").cogroup(counts.where(F.col("kind") == COUNTS).groupBy("block"))
            .applyInArrow(finish, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                                  "base_score double, score double"))
