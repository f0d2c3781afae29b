"""Rearranged texts: cuts by the skip list against plain slicing, and exact restoration."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termflow.llm import fill_middle


@pytest.mark.parametrize("n", [0, 1, 15, 16, 17, 300, 20_000])
def test_skip_list_finds_every_rank(n):
    widths = np.random.default_rng(n).integers(1, 9, n)
    units = fill_middle.SkipList(widths)
    before = np.concatenate([[0], np.cumsum(widths)])
    ranks = range(n + 1) if n < 1_000 else [0, 1, n - 1, n, *range(7, n, 611)]
    assert [units.offset(r) for r in ranks] == [before[r] for r in ranks]
    assert n < 1_000 or len(units.lanes) > 2


def by_slicing(doc_id, text):
    """The rearrangement stated directly."""
    text = text or ""
    n, digest = len(text), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i: i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return doc_id, n, "spm", a, b - a, "<S>" + s + "<P>" + p + "<M>" + m
    return doc_id, n, "psm", a, b - a, "<P>" + p + "<S>" + s + "<M>" + m


def test_texts_are_cut_and_restored(spark):
    r = random.Random(3)
    # made up: any characters, pieces of the marks among them
    texts = ["".join(r.choices(["a", "é", "日", "🙂", "<", "P>", "<S", ">", "\n", "\r\n", " "], k=r.randint(1, 60))) for _ in range(400)]
    texts += [None, "", "x", "has <M> in it", "long 🙂 " * 30_000, texts[0], texts[0]]
    rows = [(i, t, "clash", 5) for i, t in enumerate(texts)] + [(0, texts[0], "clash", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    found = fill_middle.fill_in_middle(documents)
    assert sorted(map(tuple, found.collect())) == sorted(by_slicing(i, t) for i, t, *_ in rows)
    assert {r["form"] for r in found.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    rebuilt = found.select("doc_id", fill_middle.restore(F.col("formatted"), F.col("form")).alias("t")).distinct().collect()
    assert {r["doc_id"]: r["t"] for r in rebuilt} == {i: t or "" for i, t, *_ in rows}


def test_cuts_keep_words_whole(spark):
    text = "  one two  three\nfour, five "
    documents = spark.createDataFrame([(i, text) for i in range(60)] + [(None, text)], "doc_id long, text string")
    found = fill_middle.fill_in_middle(documents, unit=r"\S+").collect()
    starts = {0, 6, 11, 17, 23, len(text)}
    assert len(found) == 61 and {r["n"] for r in found} == {5}
    cut = [r for r in found if r["form"] != "plain"]
    assert cut and all(r["prefix_chars"] in starts and r["prefix_chars"] + r["middle_chars"] in starts for r in cut)


def test_no_documents(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
