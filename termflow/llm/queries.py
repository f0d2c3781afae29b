"""Queries over the corpus tables: each applies one operator to its whole table.

Every function takes the session and the folder that holds the tables as
Parquet, and returns one row per document, conversation, piece or hit.  Vocabulary
files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.llm import (
    byte_bpe,
    exact_dedup,
    fill_middle,
    knn_join,
    language_model,
    packing,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    warc,
)
from termflow.session import reliable_checkpoint, remove_folder, scratch_path

SHARDS = 40
TOP_K = 20
QUERY_STEP = 20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(n: int):
    """A repeatable split of documents by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents that are equal without white space stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under a model of six sevenths of the corpus."""
    documents = _table(spark, data_dir, "documents")
    return language_model.score_documents(documents, held_out=_remainder(7) == 2, tuning=_remainder(7) == 3)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by a model of the labelled ones; a fifth of the labels is never seen."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = _remainder(5) == 0
    model = quality.train(documents, labels.filter(~held_out))
    return quality.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier document has."""
    kept = suffix_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    return kept.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each tokenised document lies in the training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document; shards have near-equal bytes and equal texts stay together."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by fingerprints of three-word shingles that differ in at most two bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def encode_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's ids and of the text decoded from them."""
    encoded = byte_bpe.encode_documents(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encoding_digests(encoded)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best hits, among all vectors, of every vector whose id is a multiple of twenty."""
    vectors = knn_join.quantise(_table(spark, data_dir, "embeddings"))
    return knn_join.top_k(vectors, F.col("vec_id") % QUERY_STEP == 0, TOP_K)


def rearrange_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each text was cut for filling in its middle, and digests of the new text and of the old one rebuilt from it."""
    texts = fill_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("formatted", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("formatted"), F.col("form")), 256).alias("restored_sha256"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: size and digest of each payload, and what revisits refer to."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    found = warc.read_archives(spark, folder)
    records = reliable_checkpoint(found.select(
        "page_id", F.octet_length("payload").cast("long").alias("n_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"), "record_type", "refers_to",
    ))
    remove_folder(spark, folder)
    return warc.resolve_revisits(records).select(
        "page_id", F.col("n_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
