"""Byte-level BPE on a sentencepiece model written straight from a rank file.

Every byte is mapped to a printable character, so the byte strings of the
vocabulary become ordinary pieces.  A piece scores its negative rank: the
model then merges the lowest rank first, as byte-level BPE does.  With an
identity normaliser nothing else touches the text.  Texts are split by the
vocabulary's pattern and each pre-token is encoded on its own; decoding looks
the ids' bytes up.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.llm.arrow_text import gather, worker_cache

#: How texts are cut into pre-tokens before merging; a property of the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a Python worker remembers.
CACHED_TOKENS = 700_000


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary's byte strings in rank order, from lines of base64 text and rank."""
    with open(path, "rb") as f:
        ranked = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in f if line.strip())}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranked[i] for i in range(len(ranked))]


def byte_characters() -> str:
    """A printable character for each byte: itself where Latin-1 prints it, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: varint, 32-bit float or length-delimited."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks; the id after the last is the unknown piece."""
    characters = byte_characters()

    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece("".join(characters[b] for b in t), -float(rank), normal) for rank, t in enumerate(vocabulary)]
    pieces.append(piece("⁇", 0.0, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(vocabulary))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normaliser)


class Codec:
    """Encode and decode whole texts with one vocabulary."""

    def __init__(self, vocabulary: list[bytes], model: bytes | None = None):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.split = regex.compile(SPLIT_PATTERN).findall
        self.processor = SentencePieceProcessor(model_proto=model or sentencepiece_model(vocabulary))
        self.characters = dict(enumerate(byte_characters()))
        self.bytes = np.frombuffer(b"".join(vocabulary), np.uint8)
        self.lengths = np.array([len(t) for t in vocabulary], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        # a pre-token that is in the vocabulary is that token, whatever the merges would give
        self.whole = {t.decode(): np.array([i], "<u4").tobytes() for i, t in enumerate(vocabulary) if _is_text(t)}
        self.known = dict(self.whole)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self.split(t) for t in texts]
        if len(self.known) > CACHED_TOKENS:
            self.known = dict(self.whole)
        new = list(set().union(*split).difference(self.known))
        for i in range(0, len(new), 50_000):
            part = new[i: i + 50_000]
            mapped = [t.encode().decode("latin-1").translate(self.characters) for t in part]
            found = self.processor.encode(mapped, num_threads=1)
            self.known.update((t, np.array(ids, "<u4").tobytes()) for t, ids in zip(part, found))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, tokens)), "<u4") for tokens in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return gather(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


def encode_documents(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Encode every text and decode its ids again.

    One row per input row: doc_id, n_tokens, ids (32-bit little-endian values
    back to back) and the decoded bytes.  A null text is an empty one, without
    ids; other columns are left out.
    """
    vocabulary = read_ranks(ranks_file)
    model = sentencepiece_model(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs, key = worker_cache("codecs"), hashlib.sha256(model).digest()
        codec = codecs.get(key) or codecs.setdefault(key, Codec(vocabulary, model))
        for b in batches:
            for i in range(0, len(b), 500):  # the output of a few hundred texts at a time
                part = b.slice(i, 500)
                ids = codec.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                        pa.array([codec.decode(x) for x in ids], pa.binary()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # two steps a byte pair: the decimal text of each id is looked up, not formatted
    for b in batches:
        ids = [np.frombuffer(x, "<u4") for x in b.column("ids").to_pylist()]
        decimal = [hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest() for x in ids]
        decoded = [hashlib.sha256(x).hexdigest() for x in b.column("decoded").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), b.column("n_tokens"), pa.array(decimal, pa.string()), pa.array(decoded, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """SHA-256 of the decimal ids joined by commas, and of the decoded bytes."""
    return encoded.mapInArrow(_digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
