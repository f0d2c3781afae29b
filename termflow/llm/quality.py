"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded from its words and
from how its characters follow each other, a gated attention network weighs the
passages, and the weighted mean of their encodings gives the document's score.
Only documents carry labels; which passages matter is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.llm.arrow_text import flat_text, slices

PASSAGE_BYTES = 1024
#: Passages whose bytes are looked at together.
PASSAGES_AT_ONCE = 256
THRESHOLD = 0.3
#: Labelled documents that a model is fitted on, and passages of each, evenly spread over the text, at most.
TRAIN_DOCUMENTS = 4_000
TRAIN_PASSAGES = 24
#: Numbers that words are hashed to.
WORD_BITS = 10
N_WORDS = 1 << WORD_BITS

#: Kinds of bytes: 0 none of these, then each on its own.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\t\r", ".", ",", "!?", "-_'\"",
          "|", "#$%&*@^~+=", "()[]{}<>", ":;/\\"]
N_KINDS = len(_KINDS) + 2
_KIND = np.zeros(256, np.int64)
_KIND[128:] = N_KINDS - 1
for _i, _chars in enumerate(_KINDS, 1):
    _KIND[list(_chars.encode())] = _i
N_PAIRS = N_KINDS * N_KINDS
N_FEATURES = N_PAIRS + 1 + N_WORDS

#: Bytes of words in lower case, 0 for those between words.
_WORD_BYTE = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b * (b >= 128) for b in range(256)], np.uint64)
#: First bytes of characters from scripts that are written without spaces, each a word of its own.
_ALONE = np.arange(256) >= 0xE3
_MIX = 0x9E3779B97F4A7C15
_POWERS = np.array([pow(_MIX, i + 1, 1 << 64) for i in range(PASSAGE_BYTES)], np.uint64)


def _words(data: np.ndarray, passage: np.ndarray, n: int) -> np.ndarray:
    """How often each hashed word starts in each of ``n`` passages, given the passage of each byte."""
    letters = _WORD_BYTE[data]
    opens = letters > 0
    opens[1:] &= (letters[:-1] == 0) | _ALONE[data[1:]] | (passage[1:] != passage[:-1])
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros((n, N_WORDS))
    # what lies between words counts as 0, so each sum covers one word
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    word = np.add.reduceat(letters[starts[0]:] * _POWERS[place % PASSAGE_BYTES], starts - starts[0])
    word = (word ^ (word >> np.uint64(32))) * np.uint64(_MIX) >> np.uint64(64 - WORD_BITS)
    return np.bincount(passage[starts] * N_WORDS + word.astype(np.int64), minlength=n * N_WORDS).reshape(n, -1)


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passage features of a batch and the first passage of each document.

    A passage is up to ``PASSAGE_BYTES`` of its document; its features are the
    square roots of the shares of each pair of neighbouring kinds of bytes, its
    length, and the square roots of the shares of its hashed words.  An empty
    document has one empty passage.
    """
    counts = np.maximum(1, -(-np.diff(offsets) // PASSAGE_BYTES))
    first = np.cumsum(counts) - counts
    total = int(counts.sum())
    starts = np.repeat(offsets[:-1], counts) + (np.arange(total) - np.repeat(first, counts)) * PASSAGE_BYTES
    sizes = np.minimum(np.repeat(offsets[1:], counts) - starts, PASSAGE_BYTES)
    opens = np.zeros(total, bool)
    opens[first] = True
    out = np.empty((total, N_FEATURES), np.float32)
    for at in range(0, total, PASSAGES_AT_ONCE):
        part = slice(at, at + PASSAGES_AT_ONCE)
        start, size = starts[part], sizes[part]
        kind = _KIND[data[start[0]: start[-1] + size[-1]]]
        before = np.concatenate([_KIND[data[start[0] - 1: start[0]]] if start[0] else [0], kind])[: len(kind)]
        before[(start - start[0])[opens[part] & (size > 0)]] = 0
        passage = np.repeat(np.arange(len(size)), size)
        pairs = np.bincount((passage * N_KINDS + before) * N_KINDS + kind, minlength=len(size) * N_PAIRS)
        out[part, :N_PAIRS] = np.sqrt(pairs.reshape(len(size), -1) / np.maximum(size, 1)[:, None])
        out[part, N_PAIRS] = size / PASSAGE_BYTES
        words = _words(data[start[0]: start[-1] + size[-1]], passage, len(size))
        out[part, N_PAIRS + 1:] = np.sqrt(words / np.maximum(words.sum(axis=1), 1)[:, None])
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Model:
    """Encoder, gated attention and output weights."""

    encoder: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def forward(self, x: np.ndarray, first: np.ndarray):
        sizes = np.diff([*first, len(x)])
        h = np.tanh(x @ self.encoder)
        v, g = np.tanh(h @ self.value), _sigmoid(h @ self.gate)
        e = (v * g) @ self.attend
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), sizes))
        a = e / np.repeat(np.add.reduceat(e, first), sizes)
        z = np.add.reduceat(a[:, None] * h, first)
        return _sigmoid(z @ self.out + self.bias[0]), (sizes, h, v, g, a, z)

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.forward(x, first)[0] if len(first) else np.zeros(0)

    def gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, in the order of the fields."""
        p, (sizes, h, v, g, a, z) = self.forward(x, first)
        d = (p - y) / len(y)
        dz = np.repeat(d[:, None] * self.out, sizes, axis=0)
        da = (dz * h).sum(axis=1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, first), sizes))
        dv = de[:, None] * self.attend * g * (1 - v * v)
        dg = de[:, None] * self.attend * v * g * (1 - g)
        dh = (a[:, None] * dz + dv @ self.value.T + dg @ self.gate.T) * (1 - h * h)
        return [x.T @ dh, h.T @ dv, h.T @ dg, (v * g).T @ de, z.T @ d, np.array([d.sum()])]


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 60, hidden: int = 24, seed: int = 0) -> Model:
    """Fit by Adam on mini-batches of bags, each an array of passage features."""
    random = np.random.default_rng(seed)
    n = N_FEATURES
    shapes = [(n, hidden), (hidden, hidden), (hidden, hidden), (hidden,), (hidden,), (1,)]
    model = Model(*(random.normal(0, (1 if k == 0 else 0.3), s).astype(np.float32) * (s[-1] > 1) for k, s in enumerate(shapes)))
    model.encoder[N_PAIRS + 1:] = 0  # a word that the labelled documents lack says nothing
    weights = list(vars(model).values())
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs if len(bags) else 0):
        order = random.permutation(len(bags))
        for at in range(0, len(order), 64):
            chosen = order[at: at + 64]
            x = np.vstack([bags[i] for i in chosen])
            first = np.cumsum([0, *(len(bags[i]) for i in chosen[:-1])])
            step += 1
            for w, (m, s), grad in zip(weights, moments, model.gradients(x, first, labels[chosen])):
                grad = grad + 1e-4 * w
                m += 0.1 * (grad - m)
                s += 0.001 * (grad * grad - s)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def _some_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of each text, at most ``TRAIN_PASSAGES`` of them, from its start to its end."""
    for b in batches:
        bags = []
        for text in b.column("text").to_pylist():
            data = text.encode()
            n = max(1, -(-len(data) // PASSAGE_BYTES))
            chosen = range(n) if n <= TRAIN_PASSAGES else [i * (n - 1) // (TRAIN_PASSAGES - 1) for i in range(TRAIN_PASSAGES)]
            bags.append([data[i * PASSAGE_BYTES: (i + 1) * PASSAGE_BYTES] for i in chosen])
        columns = [b.column("doc_id"), b.column("quality"), pa.array(bags, pa.list_(pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "quality", "passages"])


def train(documents: DataFrame, labels: DataFrame, max_documents: int = TRAIN_DOCUMENTS) -> Model:
    """Fit on labelled documents: doc_id and text; doc_id and quality (1 good, 0 bad; null rows are left out).

    At most ``max_documents`` are used, those with the smallest hash of their id, and
    at most ``TRAIN_PASSAGES`` passages of each.  Rows that repeat a doc_id each count.
    """
    known = labels.filter("quality is not null").select("doc_id", F.col("quality").cast("int"))
    chosen = known.join(documents.select("doc_id").distinct(), "doc_id").orderBy(F.xxhash64("doc_id"), "quality").limit(max_documents)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    found = rows.mapInArrow(_some_passages, "doc_id long, quality int, passages array<binary>").collect()
    found.sort(key=lambda r: (r["doc_id"], r["quality"], r["passages"]))
    bags = [
        encode_passages(np.frombuffer(b"".join(r["passages"]), np.uint8), np.cumsum([0, *map(len, r["passages"])]))[0] for r in found
    ]
    return fit(bags, np.array([r["quality"] for r in found], np.float32))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text, one row per input row; null counts as empty."""
    weights = list(vars(model).values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*weights)
        for b in slices(batches, "text", 2 << 20):
            scores = own.score(*encode_passages(*flat_text(b.column("text"))))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double")
