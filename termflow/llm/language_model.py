"""Log probabilities of documents under a deleted-interpolation bigram model.

The probability of a token after its context mixes three estimates: the
maximum-likelihood bigram, the maximum-likelihood unigram and a uniform one.
The weights depend on how often the context was seen.  They are learned by
expectation maximisation on the bigrams of tuning documents, whose own counts
are left out (deleted) while the weights are fitted.

Texts are handled in chunks.  Each chunk asks once for every distinct word and
bigram that it has, however often they occur in it.  The requests are
partitioned by a hash of the whole word or bigram, so a frequent word brings
one request a chunk and its bigrams spread over all partitions.  The counts of
the corpus come back to the chunk, which then scores its texts by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.llm.arrow_text import flat_text, pack, release_memory, slices, unpack
from termflow.session import reliable_checkpoint

CHUNK_BYTES = 9 << 20
PARTITION_BYTES = 12 << 20
ROUNDS = 25
#: Levels of context frequency, one for each power of two.
LEVELS = 64

TRAIN, TUNE, HELD_OUT = 0, 1, 2

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_CODE[ord("A"): ord("Z") + 1] = _CODE[ord("a"): ord("z") + 1]
_BASE = 0x5851F42D4C957F2D
_UNBASE = pow(_BASE, -1, 1 << 64)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Keys of words are odd, those of bigrams even.
_WORD = np.uint64(1)
#: Bigrams keep 48 bits: of 10**11 different ones less than one in a thousand shares its counts with another.
_PAIR_BITS = ~np.uint64((1 << 16) - 1)
START, END = np.uint64(1 << 20) | _WORD, np.uint64(2 << 20) | _WORD


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odd 64-bit hashes of all lower-cased words, each text closed by END, and the texts they are in."""
    n_texts = len(offsets) - 1
    solid = np.concatenate([~_WHITE[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], solid[:-1]])
    starts = np.flatnonzero(solid & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~solid))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODE[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    value = (sums[ends] - sums[starts]) * _powers(_UNBASE, len(data) + 1)[starts]
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    text = np.searchsorted(offsets, starts, "right") - 1
    counts = np.bincount(text, minlength=n_texts)
    tokens = np.full(len(starts) + n_texts, END)
    tokens[np.arange(len(starts)) + text] = value | _WORD
    return tokens, np.repeat(np.arange(n_texts), counts + 1)


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))


def number_keys(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct words and bigrams of texts that begin at ``first``.

    Also, for each token, the places among them of its word and of the bigram
    that it ends.
    """
    before = np.concatenate([[START], tokens[:-1]])
    before[first] = START
    pair = before * _PAIR + tokens
    pair = (pair ^ (pair >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    pair ^= pair >> np.uint64(32)
    keys, place = np.unique(np.concatenate([tokens, pair & _PAIR_BITS]), return_inverse=True)
    return keys, place[: len(tokens)], place[len(tokens):]


def _ask(partitions: int):
    """A chunk's words and bigrams with its own counts, packed for each partition, and its texts as word numbers."""
    edges = np.array([k * (1 << 64) // partitions for k in range(1, partitions)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        chunk = TaskContext.get().partitionId() << 33
        for b in slices(batches, "text", CHUNK_BYTES):
            tokens, text = word_hashes(*flat_text(b.column("text")))
            keys, word, pair = number_keys(tokens, _heads(text))
            role = b.column("role").to_numpy().astype(np.uint8)

            def count(chosen: np.ndarray) -> np.ndarray:
                return sum(np.bincount(at[chosen], minlength=len(keys)) for at in (word, pair)).astype(np.int32)

            n, tuning = count(role[text] != HELD_OUT), count(role[text] == TUNE)
            # frequent words get small numbers, which take less room
            times = np.bincount(word, minlength=len(keys))
            words = np.flatnonzero(times)
            words = words[np.argsort(-times[words], kind="stable")]
            number = np.zeros(len(keys), np.int32)
            number[words] = np.arange(len(words))
            # the texts keep a negative bucket of their own chunk
            buckets = [-1 - chunk]
            values = [pack(b.column("doc_id").to_numpy(), role, np.bincount(text, minlength=len(b)),
                           np.diff(keys[words], prepend=np.uint64(0)), number[word])]
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
                if end > start:
                    buckets.append(k)
                    values.append(pack(np.diff(keys[start:end], prepend=np.uint64(0)), n[start:end], tuning[start:end]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets, pa.int64()), pa.array([chunk] * len(buckets), pa.int64()), pa.array(values, pa.binary())],
                ["bucket", "chunk", "value"],
            )
            chunk += 1

    return run


def _answer(group: pd.DataFrame) -> pd.DataFrame:
    """Counts over all chunks for each request of one partition; its first row has the totals of the partition's words."""
    if group["bucket"].iloc[0] < 0:
        return group.assign(words=0, tokens=0, tuning=0)
    parts = [unpack(v, np.uint64, np.int32, np.int32) for v in group["value"]]
    keys = np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in parts])
    order = np.argsort(keys)
    new = _heads(keys[order])
    size = np.diff(np.append(new, len(keys)))
    n, tuning = (np.add.reduceat(np.concatenate([p[k] for p in parts])[order], new, dtype=np.int64) for k in (1, 2))
    is_word = (keys[order[new]] & _WORD) == _WORD
    answers = np.empty((2, len(keys)), np.int64)
    answers[:, order] = np.repeat([n, tuning], size, axis=1)
    # only tuning texts need to know what tuning texts hold
    answers[1, np.concatenate([p[2] for p in parts]) == 0] = 0
    cuts = np.cumsum([0, *(len(p[0]) for p in parts)])
    first = np.arange(len(group)) == 0
    return group.assign(
        value=[pack(*answers[:, a:b]) for a, b in zip(cuts, cuts[1:])],
        words=first * np.count_nonzero(n[is_word]), tokens=first * n[is_word].sum(), tuning=first * tuning[is_word].sum(),
    )


class Chunk:
    """The texts of a chunk, and the corpus counts of what is in them.

    ``word``, ``context`` and ``pair`` are the places of each token's counts
    in ``n`` (without held-out documents) and ``train`` (nor tuning ones; right
    only for what occurs in the chunk's tuning texts).
    """

    def __init__(self, parts: list[dict]):
        own, *answers = (p["value"] for p in sorted(parts, key=lambda p: p["bucket"]))
        self.doc_id, self.role, self.size, words, number = unpack(own, np.int64, np.uint8, np.int64, np.uint64, np.int32)
        words = np.cumsum(words, dtype=np.uint64)
        self.text = np.repeat(np.arange(len(self.size)), self.size)
        first = np.cumsum(self.size) - self.size
        _, self.word, self.pair = number_keys(words[number], first)
        # a text's start is as frequent as its end, the last token
        self.context = np.concatenate([self.word[-1:], self.word[:-1]])
        self.context[first] = self.word[-1]
        self.n, tuning = (np.concatenate(c) for c in zip(*(unpack(v, np.int64, np.int64) for v in answers)))
        self.train = self.n - tuning


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    release_memory()
    for b in batches:
        for parts in b.column("parts"):
            yield Chunk(parts.as_py())


def _tuning_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bigram occurs in a chunk's tuning texts; training counts of it, its context and its word."""
    for c in _chunks(batches):
        tokens = np.flatnonzero(c.role[c.text] == TUNE)
        if len(tokens):
            _, first, times = np.unique(c.pair[tokens], return_index=True, return_counts=True)
            at = tokens[first]
            value = pack(times, c.train[c.pair[at]], c.train[c.context[at]], c.train[c.word[at]])
            yield pa.RecordBatch.from_arrays([pa.array([value], pa.binary())], ["value"])


def _level(context_count: np.ndarray) -> np.ndarray:
    return np.log2(context_count + 1).astype(np.int64)


def _expect(weights: np.ndarray, train_tokens: int, distinct: int):
    """Expected uses of each part of the mixture, by level of context frequency."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((LEVELS, 3))
        for b in batches:
            for value in b.column("value"):
                times, pair, context, word = unpack(value.as_py(), *[np.int64] * 4)
                level = _level(context)
                estimates = [pair / np.maximum(context, 1), word / max(train_tokens, 1), np.full(len(pair), 1 / (distinct + 1))]
                share = weights[level] * np.stack(estimates, axis=1)
                share *= (times / share.sum(axis=1))[:, None]
                sums += np.stack([np.bincount(level, share[:, k], LEVELS) for k in range(3)], axis=1)
        used = np.flatnonzero(sums.sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(sums[used, k]) for k in range(3))], ["level", "a", "b", "c"])

    return run


def learn_weights(bigrams: DataFrame, train_tokens: int, distinct: int) -> np.ndarray:
    """Mixture weights for each level of context frequency, by expectation maximisation over all tuning bigrams.

    A few imagined observations keep levels without tuning data at even odds.
    """
    prior = np.array([0.3, 0.6, 0.1])
    weights = np.tile(prior, (LEVELS, 1))
    for _ in range(ROUNDS):
        expected = bigrams.mapInArrow(_expect(weights, train_tokens, distinct), "level long, a double, b double, c double")
        found = expected.groupBy("level").agg(*(F.sum(c).alias(c) for c in "abc")).collect()
        if not found:
            break
        sums = np.tile(2 * prior, (LEVELS, 1))
        for r in found:
            sums[r["level"]] += r["a"], r["b"], r["c"]
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _score(weights: np.ndarray, tokens: int, distinct: int):
    """One row for each text of the chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for c in _chunks(batches):
            around, n = c.n[c.context], c.n[c.word]
            w = weights[_level(around)]
            w[around == 0, 0] = 0
            p = w[:, 0] * c.n[c.pair] / np.maximum(around, 1) + w[:, 1] * n / max(tokens, 1) + w[:, 2] / (distinct + 1)

            def add(values: np.ndarray) -> np.ndarray:
                return np.bincount(c.text, values, len(c.size))

            columns = {
                "doc_id": c.doc_id, "held_out": c.role == HELD_OUT, "n_tokens": c.size, "n_known": add(n > 0).astype(np.int64),
                "train_tokens": np.full(len(c.size), tokens), "base_score": add(np.log10(n + 1)) - c.size * np.log10(tokens + distinct + 1),
                "score": add(np.log10(p / w.sum(axis=1))),
            }
            yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    return run


def ask_counts(rows: DataFrame) -> DataFrame:
    """Requests of all chunks (bucket, chunk, value) for partitions of about ``PARTITION_BYTES`` of text each."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0]
    return rows.mapInArrow(_ask(-(-(size or 1) // PARTITION_BYTES)), "bucket long, chunk long, value binary")


def score_documents(documents: DataFrame, held_out, tuning) -> DataFrame:
    """Score every whole text by a model of those that are not ``held_out``.

    ``held_out`` and ``tuning`` are conditions on doc_id; tuning documents fit
    the mixture weights.  One row per input row: doc_id, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (add-one
    unigram model) and score, both log10 probabilities of the text.  A null
    text is an empty one and has its end token; a null doc_id becomes -1;
    other columns are left out.
    """
    role = F.when(held_out, HELD_OUT).when(tuning, TUNE).otherwise(TRAIN)
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.col("text").cast("string"), role.alias("role")
    )
    totals = ("words", "tokens", "tuning")
    answers = ask_counts(rows).groupBy("bucket").applyInPandas(
        _answer, "bucket long, chunk long, value binary, words long, tokens long, tuning long"
    )
    chunks = reliable_checkpoint(
        answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "value")).alias("parts"), *(F.sum(c).alias(c) for c in totals))
    )
    distinct, tokens, tuned = (n or 0 for n in chunks.agg(*(F.sum(c) for c in totals)).first())
    parts = chunks.select("parts")
    bigrams = parts.mapInArrow(_tuning_bigrams, "value binary").persist()
    weights = learn_weights(bigrams, tokens - tuned, distinct)
    bigrams.unpersist()
    return parts.mapInArrow(
        _score(weights, tokens, distinct),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
