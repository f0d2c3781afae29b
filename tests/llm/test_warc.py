"""Web archives: round trips through segments and chunks, revisits, damaged records."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from termflow.llm import warc

SCHEMA = "page_id long, url string, html string, payload string, digest int"


@pytest.fixture(scope="module")
def rows():
    """Made-up pages: copies, empty and missing ones, and one that reads like an archive."""
    r = random.Random(5)
    def page(k):
        return "".join(r.choices("<p>aé日 \n\r", k=k))

    same, short = page(3_000), page(300)
    texts = [page(r.randint(0, 4_000)) for _ in range(60)] + [same] * 9 + [short] * 4 + [None, "", page(90_000)]
    texts += ["x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 40, "0\r\n\r\n" * 300]
    pages = [(i, f"http://a.test/{i}", t, "clash", 1) for i, t in enumerate(texts)]
    return [*pages, pages[62], (None, None, texts[3], "clash", 1), (500, "http://a.test/\r\nX: 1", texts[4], "clash", 1)]


@pytest.fixture(scope="module")
def records(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc") / "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), folder, segment_bytes=700, archive_bytes=20_000)
    return folder, warc.read_archives(spark, folder)


def test_pages_come_back_whole(rows, records):
    found = records[1].collect()
    assert len(found) == len(rows) and all(r["complete"] for r in found)
    largest = {}
    for page_id, _, html, *_ in rows:
        if len((html or "").encode()) >= 1_000 and page_id is not None:
            largest[html] = max(page_id, largest.get(html, 0))
    expected = []
    for page_id, _, html, *_ in rows:
        data = (html or "").encode()
        other = largest.get(html)
        revisit = page_id is not None and other is not None and page_id < other
        expected.append((page_id, hashlib.sha1(data).hexdigest(), other if revisit else None, None if revisit else data))
    got = [(r["page_id"], r["digest"], r["refers_to"], None if r["payload"] is None else bytes(r["payload"])) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert {r["url"] for r in found if r["page_id"] == 500} == {"http://a.test/%0D%0AX:%201"}


def test_revisits_get_the_size_of_what_they_refer_to(rows, records):
    digests = records[1].select(
        "page_id", F.octet_length("payload").cast("long").alias("n_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )
    found = warc.resolve_revisits(digests).collect()
    sizes = {(i, len((t or "").encode())) for i, _, t, *_ in rows}
    assert len(found) == len(rows) and {(r["page_id"], r["n_bytes"]) for r in found} == sizes


def test_archives_are_read_by_length_and_when_gzipped(spark, records, tmp_path):
    kinds = set()
    files = [r["content"] for r in spark.read.format("binaryFile").load(records[0]).collect()]
    assert len(files) > 3 and max(map(len, files)) < 22_000
    for i, content in enumerate(files):
        parts = list(warc.split_records(bytes(content)))
        assert bytes(content).endswith(warc.END) and all(len(block) <= 700 for *_, block in parts)
        kinds |= {fields["warc-type"] for _, fields, _ in parts}
        (tmp_path / f"{i}.warc.gz").write_bytes(gzip.compress(bytes(content)))
    assert kinds == {"response", "revisit", "continuation"}
    again = warc.read_archives(spark, str(tmp_path))
    assert again.exceptAll(records[1]).isEmpty() and again.count() == records[1].count()


def test_damage_is_marked(spark, tmp_path):
    def page(i, text):
        data = text.encode()
        return {"page_id": i, "url": None, "refers_to": None, "refers_to_url": None, "payload": data, "digest": hashlib.sha1(data).hexdigest()}

    whole, lost, wrong = (list(warc.page_records(page(i, f"{i}" * 2_000), "2020-01-01T00:00:00Z", 500)) for i in range(3))
    wrong = [r.replace(b"2222", b"2322", 1) for r in wrong]
    random.Random(1).shuffle(whole)
    (tmp_path / "a.warc").write_bytes(b"".join([*whole[:2], *lost[:1], *lost[2:], *wrong]))
    (tmp_path / "b.warc").write_bytes(b"".join(whole[2:]))
    found = {r["page_id"]: (r["complete"], r["payload"]) for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert found == {0: (True, bytearray(b"0" * 2_000)), 1: (False, None), 2: (False, None)}


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.read_archives(spark, folder).count() == 0
