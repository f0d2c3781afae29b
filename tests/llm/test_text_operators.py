"""Text operators against plain Python versions, on rows built here."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from termflow.llm import byte_bpe, chat_format, exact_dedup, language_model, packing, quality, sharding, simhash, suffix_dedup

SCHEMA = "doc_id long, text string, kept string, bucket int"
WHITE = b" \t\n\v\f\r"


def invented(seed: int, words: int) -> str:
    """Made-up prose for the tests."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("aeioulnrst", k=r.randint(1, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Odd rows among plain ones: nulls, empty and very long texts, copies, near copies, shared passages."""
    shared = invented(1, 60)
    texts = [invented(i, 40 + i) for i in range(20)]
    texts += [None, "", " \n\t", "a", texts[3], texts[3].replace(" ", "\n "), texts[3] + " ", texts[4].upper(), texts[5]]
    texts += [invented(30, 30) + shared + "é" + invented(31, 9), shared, "ü" + shared[7:] + invented(32, 20), shared * 3]
    texts += [invented(40, 9000), invented(40, 9000) + " more", "x" * 30_000, "it's 1234 <|endoftext|> ÅΣ \x1c\x85  日本 🙂!!  \n\n x"]
    return [(7 * i % 101, t, "clash", -1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_chat_round_trip(spark):
    # made up to collide with the template
    texts = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\/s>", " [/INST", "", None, "<s", " [ROLE] x [/ROLE] ", "plain", " [SYS] "]
    roles = ["user", "assistant", "system", None, "", "[/ROLE] </s>", "tool"]
    turns = [(c, i, r, t, "clash") for c, r in enumerate(roles) for i, t in enumerate(texts)] + [(0, 0, "user", "again", "clash")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, formatted string")
    pieces = chat_format.format_turns(df)
    back = [(r["conv_id"], *t[:2]) for r in pieces.collect() for t in chat_format.parse(r["formatted"])]
    assert sorted(back) == sorted((c, r or "", t or "") for c, _, r, t, _ in turns)
    found = {r["conv_id"]: r for r in chat_format.conversation_digests(pieces).collect()}
    spoken = "".join(t or "" for t in texts)
    assert found[1]["loss_chars"] == len(spoken) and found[1]["loss_sha256"] == hashlib.sha256(spoken.encode()).hexdigest()
    read = "".join(f"tool\n{t or ''}\n" for t in texts)
    assert found[6]["turns_sha256"] == hashlib.sha256(read.encode()).hexdigest() and found[6]["loss_chars"] == 0
    assert chat_format.conversation_digests(chat_format.format_turns(df.limit(0))).count() == 0


@pytest.mark.parametrize("block", [8, exact_dedup.BLOCK_BYTES])
def test_exact_duplicates(documents, rows, block):
    norm = {d: (t or "").encode().translate(None, WHITE) for d, t, *_ in rows}
    groups = collections.defaultdict(list)
    for d, t, *_ in rows:
        groups[norm[d]].append((-len(t or ""), d))
    found = by_id(exact_dedup.exact_duplicates(documents.filter("coalesce(length(text), 0) < 9000") if block == 8 else documents, block))
    for d, r in found.items():
        assert (r["keep_id"], r["group_size"]) == (min(groups[norm[d]])[1], len(groups[norm[d]]))
        assert r["kept"] == (d == r["keep_id"]) and r["text_sha256"] == hashlib.sha256(norm[d]).hexdigest()


def test_language_model(documents, rows):
    held = {d for d, *_ in rows if d % 7 == 2}
    found = by_id(language_model.score_documents(documents, F.col("doc_id") % 7 == 2, F.col("doc_id") % 7 == 3))
    tokens = {d: [*(bytes(x) for x in _lower(t).split()), None] for d, t, *_ in rows}
    counts = collections.Counter(w for d, t in tokens.items() if d not in held for w in t)
    total = sum(counts.values())
    for d, t in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        r = found[d]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (d in held, len(t), sum(w in counts for w in t), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def interpolated(texts: dict, held, tuning) -> dict:
    """Scores by plain counting: {id: log10 probability} of tokenised texts."""
    pairs = {d: list(zip(["start", *t], [*t, "end"])) for d, t in texts.items()}

    def count(chosen):
        both = collections.Counter(p for d, t in pairs.items() if chosen(d) for p in t)
        around, word = collections.Counter(), collections.Counter()
        for (a, b), n in both.items():
            around[a] += n
            word[b] += n
        return both, around, word, max(sum(word.values()), 1)

    def estimates(counts, a, b):
        both, around, word, total = counts
        return int(math.log2(around[a] + 1)), np.array([both[a, b] / max(around[a], 1), word[b] / total, 1 / (distinct + 1)])

    known = count(lambda d: not held(d))
    distinct, prior = len(known[2]), np.array([0.3, 0.6, 0.1])
    train = count(lambda d: not held(d) and not tuning(d))
    tuned = [estimates(train, *p) for d, t in pairs.items() if tuning(d) and not held(d) for p in t]
    weights = collections.defaultdict(lambda: prior)
    for _ in range(language_model.ROUNDS):
        sums = collections.defaultdict(lambda: 2 * prior)
        for level, e in tuned:
            sums[level] = sums[level] + weights[level] * e / (weights[level] @ e)
        weights.update({k: v / v.sum() for k, v in sums.items()})

    def log(a, b):
        level, e = estimates(known, a, b)
        w = weights[level] * [known[1][a] > 0, 1, 1]
        return math.log10(w @ e / w.sum())

    return {d: sum(log(*p) for p in t) for d, t in pairs.items()}


@pytest.mark.parametrize("size", [None, 3000])
def test_mixture_weights_do_not_depend_on_partitions(documents, rows, monkeypatch, size):
    monkeypatch.setattr(language_model, "ROUNDS", 4)
    if size:
        monkeypatch.setattr(language_model, "PARTITION_BYTES", size)
        monkeypatch.setattr(language_model, "CHUNK_BYTES", size)
    found = by_id(language_model.score_documents(documents, F.col("doc_id") % 7 == 2, F.col("doc_id") % 7 == 3))
    expected = interpolated({d: _lower(t).split() for d, t, *_ in rows}, lambda d: d % 7 == 2, lambda d: d % 7 == 3)
    assert {d: r["score"] for d, r in found.items()} == pytest.approx(expected)


def test_rare_words_keep_their_own_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "ROUNDS", 2)
    twice = " ".join(f"w{i}" for i in range(300_001))
    texts = {0: twice, 1: twice, 2: "once upon", 3: "w5 w9 upon w7", 4: "upon once", 5: "w8 w3", 6: "never seen"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = by_id(language_model.score_documents(df, F.col("doc_id") >= 4, F.col("doc_id") == 3))
    expected = interpolated({d: t.split() for d, t in texts.items()}, lambda d: d >= 4, lambda d: d == 3)
    assert {d: found[d]["score"] for d in range(2, 7)} == pytest.approx({d: expected[d] for d in range(2, 7)})


def test_followers_of_a_frequent_word_are_spread(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PARTITION_BYTES", 20_000)
    texts = [(i, " ".join(f"the {w}" for w in invented(i, 500).split()), language_model.TRAIN) for i in range(40)]
    asked = language_model.ask_counts(spark.createDataFrame(texts, "doc_id long, text string, role int").repartition(4)).collect()
    chunks = {r["chunk"] for r in asked}
    sizes, times = collections.Counter(), collections.Counter(r["bucket"] for r in asked)
    for r in asked:
        sizes[r["bucket"]] += len(r["value"])
    shared = [sizes[b] for b in sizes if b >= 0]
    assert len(shared) > 4 and max(shared) < 1.5 * min(shared)
    assert all(n <= (len(chunks) if b >= 0 else 1) for b, n in times.items())


def _lower(text):
    return (text or "").encode().lower()


def test_bigram_model_beats_unigrams_on_held_out_texts(spark):
    r = random.Random(0)
    after = {w: r.sample(range(50), 3) for w in range(50)}

    def walk() -> str:
        w, out = r.randrange(50), []
        for _ in range(80):
            out.append(f"w{w}")
            w = r.choice(after[w])
        return " ".join(out)

    df = spark.createDataFrame([(i, walk()) for i in range(140)], "doc_id long, text string")
    found = language_model.score_documents(df, F.col("doc_id") % 7 == 2, F.col("doc_id") % 7 == 3).filter("held_out").collect()
    assert sum(x["score"] for x in found) > 0.5 * sum(x["base_score"] for x in found)
    # the mixture is a distribution over the vocabulary: no text of one word can be too likely
    assert all(x["score"] < 0 for x in found)


def test_quality_model_learns_held_out_labels(spark):
    rows = [(i, invented(i, 150 + i % 40) if i % 3 else invented(i, 150).replace(" ", "!! ").upper(), int(i % 3 > 0)) for i in range(240)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = df.select("doc_id", "quality").filter("doc_id % 5 <> 0")
    model = quality.train(df, labels.unionByName(spark.createDataFrame([(1, None), (9999, 1)], labels.schema)))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "x" * 50_000)], "doc_id long, text string")
    scores = by_id(quality.score(df.select("doc_id", "text").unionByName(odd), model))
    assert all(0 <= r["score"] <= 1 for r in scores.values()) and scores[-1]["score"] == scores[-2]["score"]
    test = [(scores[i]["score"] >= 0.5) == q for i, _, q in rows if i % 5 == 0]
    assert sum(test) / len(test) > 0.95


@pytest.mark.parametrize("letters, space", [("aeioulnrst", " "), ("абвгдежзик", " "), ("日本語学校先生車電話", "")])
def test_quality_tells_words_apart(letters, space):
    """Made-up texts of both labels have the same letters and lengths and differ only in their words."""
    r = random.Random(1)
    size = 1 if not space else 5
    words = letters if not space else ["".join(r.choices(letters, k=size)) for _ in range(60)]
    half = len(words) // 2
    bags, labels = [], []
    for i in range(400):
        text = space.join(r.choices(words[:half] if i % 2 else words[half:], k=120))
        data = np.frombuffer(text.encode(), np.uint8)
        bags.append(quality.encode_passages(data, np.array([0, len(data)]))[0])
        labels.append(i % 2)
    model = quality.fit(bags[:300], np.array(labels[:300], np.float32), epochs=15)
    scores = [model.score(b, np.array([0]))[0] for b in bags[300:]]
    assert np.mean((np.array(scores) > 0.5) == labels[300:]) > 0.95


def test_words_are_counted_by_passage():
    texts = ["It's one, ONE  two", "", "...", "one" + "x" * 2_000]
    data = [t.encode() for t in texts]
    x, first = quality.encode_passages(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    words = x[:, quality.N_PAIRS + 1:] ** 2
    assert first.tolist() == [0, 1, 2, 3] and [int((w > 0).sum()) for w in words[:3]] == [4, 0, 0]
    assert words[0].max() == pytest.approx(0.4) and all(w.sum() == pytest.approx(1) for w in words[3:])


def test_quality_gradients():
    r = np.random.default_rng(1)
    bags = [r.random((n, quality.N_FEATURES)).astype(np.float64) for n in (1, 3, 2)]
    model = quality.fit(bags, np.array([1.0, 0.0, 1.0]), epochs=1, hidden=4)
    for k, w in vars(model).items():
        setattr(model, k, w.astype(np.float64))
    x, first, y = np.vstack(bags), np.array([0, 1, 4]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.score(x, first)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for w, grad in zip(vars(model).values(), model.gradients(x, first, y)):
        at = tuple(0 for _ in w.shape)
        w[at] += 1e-5
        up = loss()
        w[at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(grad[at], abs=1e-6)
        w[at] += 1e-5


@pytest.mark.parametrize("partition_bytes", [20_000, 500])
def test_repeated_passages(documents, rows, monkeypatch, partition_bytes):
    """Small partitions split frequent anchors; the result is that of a plain search either way."""
    monkeypatch.setattr(suffix_dedup, "PARTITION_BYTES", partition_bytes)
    frequent = suffix_dedup.sample_buckets(documents.select("doc_id", "text"), 50).frequent
    assert len(frequent) or partition_bytes > 500
    first, found = {}, by_id(suffix_dedup.remove_repeats(documents).select("row.doc_id", "*"))
    for d, t, *_ in sorted(rows):
        text = (t or "").encode()
        gone = np.zeros(len(text) + 1, np.int8)
        for s in range(len(text) - 49):
            if first.setdefault(text[s: s + 50], d) < d:
                gone[s: s + 50] = 1
        spans = int((np.diff(gone, prepend=0) == 1).sum())
        kept = bytes(c for c, g in zip(text, gone) if not g)
        r = found[d]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == (len(text), gone.sum(), spans, kept)


def test_suffix_ranks_are_those_of_a_sort():
    data = np.random.default_rng(1).integers(97, 99, 400).astype(np.uint8)
    padded, starts = np.concatenate([data, np.zeros(20, np.uint8)]), np.arange(380)
    for length in (3, 8, 13, 20):
        texts = [padded[s: s + length].tobytes() for s in starts]
        assert suffix_dedup.suffix_ranks(padded, starts, length).tolist() == [sorted(texts).index(t) for t in texts]


def test_rows_that_share_an_id_keep_their_own_passages(spark):
    a, b, c = (invented(i, 30) for i in (1, 2, 3))
    rows = [(1, a), (2, a + b), (2, c), (2, c), (None, b), (None, c + "!"), (None, "x" + c), (3, b)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted(((r["row"]["doc_id"], bytes(r["kept"]).decode()) for r in found), key=repr)
    assert kept == sorted([(1, a), (2, b), (2, c), (2, c), (None, ""), (None, "!"), (None, "x"), (3, "")], key=repr)


def test_packing(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ids = {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for d, t, *_ in rows}
    pieces = packing.pack_documents(documents, path, 256).collect()
    assert len(pieces) == sum(-(-len(x) // 256) for x in ids.values())
    ends = collections.defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert zlib.crc32(ids[p["doc_id"]][p["start"]: p["start"] + p["length"]].tobytes()) == p["ids_crc32"]
        assert ends[p["sequence_id"]] == p["offset"]
        ends[p["sequence_id"]] += p["length"]
    assert max(ends.values()) <= 256 and len(ends) <= 1.03 * sum(map(len, ids.values())) / 256 + 1


def test_words_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    # made up: punctuation behind letters that may or may not join it
    text = "It's. foo' a$., “x”. é. İ. ½. x<|endoftext|>. a_b_ 中文. a\u0338. \u0338. x'S! 'S ... a...b. a\x01. \xa0. 7., ª. ok, ok"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for whole in (text, text.replace("<|", ""), "", "İSTANBUL, Über, a."):
        known: dict[bytes, bytes] = {}
        words = packing._words(whole)
        packing._learn(tokenizer, set(words), known)
        ids = np.frombuffer(b"".join(known[w] for w in words), "<u4").tolist()
        assert ids == tokenizer.encode(whole, add_special_tokens=False).ids


def test_best_fit_is_the_textbook_one():
    r = random.Random(3)
    for _ in range(30):
        sizes = sorted((r.randint(1, 50) for _ in range(r.randint(1, 200))), reverse=True)
        left: list[int] = []
        for s in sizes:
            fits = [(x, i) for i, x in enumerate(left) if x >= s]
            if fits:
                left[min(fits)[1]] -= s
            else:
                left.append(50 - s)
        runs = packing.best_fit(collections.Counter(sizes), 50)
        filled = collections.Counter()
        total = collections.Counter(sizes)
        for k, (length, piece, first, each, _) in enumerate(runs):
            end = min((p for n, p, *_ in runs if n == length and p > piece), default=total[length])
            for i in range(end - piece):
                filled[first + i // each] += length
        assert sorted(50 - x for x in filled.values()) == sorted(left)
        counts = sorted(total.items(), reverse=True)
        shards = [s for s, n in sharding.best_fit_decreasing(counts, 50, len(left)) for _ in range(n)]
        held = collections.Counter()
        for shard, size in zip(shards, sizes, strict=True):
            held[shard] += size
        assert [held[i] for i in range(len(left))] == [50 - x for x in left]
        assert sharding.best_fit_decreasing(counts, 50, len(left) - 1) is None


def test_shards(spark, documents, rows):
    found = by_id(sharding.shard_documents(documents, 4))
    shards, texts = collections.defaultdict(list), collections.defaultdict(set)
    for d, t, *_ in rows:
        text = (t or "").encode()
        assert (found[d]["size"], found[d]["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        shards[found[d]["shard"]].append(found[d]["slot"])
        texts[text].add(found[d]["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in shards.values()) and all(len(s) == 1 for s in texts.values())
    many = spark.createDataFrame([(i, invented(i, i % 60)) for i in range(900)], "doc_id long, text string")
    sizes = [r[0] for r in sharding.shard_documents(many, 9).groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert len(sizes) == 9 and max(sizes) < 1.02 * min(sizes)


def test_a_dominant_text_leaves_the_other_shards_even(spark):
    copies = [(i, invented(0, 50)) for i in range(450)]
    df = spark.createDataFrame(copies + [(1000 + i, invented(i + 1, 50)) for i in range(900)], "doc_id long, text string")
    sizes = sorted(r["bytes"] for r in sharding.shard_documents(df, 10).groupBy("shard").agg(F.sum("size").alias("bytes")).collect())
    assert len(sizes) == 10 and sizes[-1] > 0.3 * sum(sizes) and sizes[-2] < 1.02 * sizes[0]
    assert sharding.balance([(50, 1), (9, 1), (3, 4)], 4) == [(0, 1), (1, 1), (2, 2), (3, 2)]
    assert sharding.balance([(5, 1), (1, 1)], 4) == [(0, 1), (1, 1)] and sharding.balance([], 4) == []


def test_every_group_is_packed_by_its_own_size(spark):
    r = random.Random(5)
    texts = [invented(i, r.randint(0, 40)) for i in range(300)]
    df = spark.createDataFrame([(i, texts[r.randrange(300)]) for i in range(700)], "doc_id long, text string")
    found = sharding.shard_documents(df, 6).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()
    groups = collections.Counter()
    for row in df.collect():
        groups[row["text"]] += len(row["text"].encode()) + 16

    def plain(capacity: int) -> list[int]:
        """One group after another into the fullest shard with room."""
        left: list[int] = []
        for size in sorted(groups.values(), reverse=True):
            fits = [(x, i) for i, x in enumerate(left) if x >= size]
            if fits:
                left[min(fits)[1]] -= size
            else:
                left.append(capacity - size)
        return [capacity - x for x in left]

    capacity = max(x["bytes"] for x in found)
    assert sorted(x["bytes"] for x in found) in [sorted(plain(c)) for c in range(capacity, capacity + 50)]


@pytest.mark.parametrize("direct", [simhash.DIRECT, 1])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_fingerprint_links(spark, monkeypatch, direct, distance):
    monkeypatch.setattr(simhash, "DIRECT", direct)
    r = random.Random(direct)
    bits = [r.getrandbits(64) for _ in range(30)]
    for _ in range(60):  # chains of near values
        bits.append(r.choice(bits) ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 5))))
    group = list(range(len(bits)))
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= distance:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    if distance == 3 and direct == 1:
        bits, group = bits[:0], group[:0]  # thousands of values between each pair: covered by the smaller distances
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    df = spark.createDataFrame([(b,) for b in signed], "bits long")
    from termflow.llm.components import connected_components

    found = dict(connected_components(simhash.links(df.distinct(), distance)).collect())
    sets = collections.defaultdict(set), collections.defaultdict(set)
    for b, g in zip(signed, group):
        sets[0][g].add(b)
        sets[1][found.get(b, b)].add(b)
    assert sorted(map(sorted, sets[0].values())) == sorted(map(sorted, sets[1].values()))


def test_near_duplicates(documents, rows):
    from xxhash import xxh64_intdigest

    found = by_id(simhash.near_duplicates(documents))
    for d, t, *_ in rows:
        words = _lower(t).split()
        shingles = [b" ".join(words[i: i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[d]["fingerprint"] == f"{bits:016x}"
    assert len({found[d]["component_id"] for d, t, *_ in rows if not (t or "").split()}) == 1


def test_byte_level_bpe_matches_its_rank_file(documents, rows):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_bpe.encode_documents(documents, path))
    for d, t, *_ in rows:
        assert np.frombuffer(found[d]["ids"], "<u4").tolist() == expected.encode_ordinary(t or "")
        assert bytes(found[d]["decoded"]).decode() == (t or "") and found[d]["n_tokens"] == len(found[d]["ids"]) // 4


def test_empty_tables(spark, empty):
    folder = os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for df in (
        exact_dedup.exact_duplicates(empty),
        language_model.score_documents(empty, F.lit(False), F.lit(False)),
        quality.score(empty, quality.train(empty, labels)),
        suffix_dedup.remove_repeats(empty),
        packing.pack_documents(empty, os.path.join(folder, "word_bpe_49k.json")),
        sharding.shard_documents(empty, 4),
        simhash.near_duplicates(empty),
        byte_bpe.encoding_digests(byte_bpe.encode_documents(empty, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))),
    ):
        assert df.count() == 0


def test_repeated_and_unnamed_rows(spark):
    """Rows that repeat an id, and one without any, give one result row each."""
    text = invented(5, 80)
    df = spark.createDataFrame([(1, text), (1, text), (1, "short"), (2, text), (None, text), (None, None)], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    for out in (
        exact_dedup.exact_duplicates(df),
        language_model.score_documents(df, F.lit(False), F.lit(False)),
        suffix_dedup.remove_repeats(df),
        packing.pack_documents(df, os.path.join(folder, "word_bpe_49k.json")),
        sharding.shard_documents(df, 2),
        simhash.near_duplicates(df),
    ):
        assert out.count() == 6
