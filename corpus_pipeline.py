"""From raw documents to packed training sequences.

Documents of low quality go, then exact copies, near copies and repeated
passages, and what is left is packed.  Each stage takes the session, the
documents that its predecessor kept, and the folder of the other tables; its
result is written as Parquet and read again for the next one.

Rows that share a doc_id, or have none, count as one document: they stay or go
together, and each keeps its own text.  A null text is an empty one.  Columns
besides doc_id, text and n_chars are passed on unread, whatever their names.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from termflow.llm import exact_dedup, packing, quality, simhash, suffix_dedup
from termflow.session import remove_folder, scratch_path


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ids are in ``kept``, with all their columns; a null id only equals another one."""
    same = F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id"))
    return docs.alias("docs").join(kept.select("doc_id").alias("kept"), same, "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on all labelled ones, rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = quality.score(docs, quality.train(docs, labels))
    return _only(docs, scores.filter(F.col("score") >= quality.THRESHOLD))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents that are equal without white space."""
    return _only(docs, exact_dedup.exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = simhash.near_duplicates(docs)
    return _only(docs, groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))


@F.pandas_udf(StringType())
def _decode(kept: pd.Series) -> pd.Series:
    """Text of the remaining bytes; characters that lost a part are left out."""
    return kept.map(lambda b: bytes(b).decode("utf-8", "ignore"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; the documents themselves stay, a null text as an empty one."""
    rest = suffix_dedup.remove_repeats(docs).select("row", _decode("kept").alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return rest.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokenised documents in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate dedup", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; the steps between lie under the session's checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        if i:
            remove_folder(spark, f"{folder}/{i - 1}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
