"""Forests over more rows than training points, on samples made up for these tests."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from termflow.operators import features


@pytest.fixture(scope="module")
def samples(spark):
    """20,000 samples whose next state mostly follows from the grades, which hardly ever repeat."""
    rows = spark.range(20_000).select(
        F.lit(1).cast("long").alias("file_id"), F.col("id").alias("row_num"), (F.rand(1) * 5).alias("ppp"), (F.rand(2) * 5).alias("ppa"),
        (F.col("id") % 3).cast("int").alias("state_code"), (F.col("id") % 2).cast("int").alias("program_code"),
    )
    return rows.withColumn("next_state", F.when(F.col("ppp") < 2, "low").when(F.col("ppa") < 3, "middle").otherwise("high")).persist()


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame([("target", "high", 0), ("target", "low", 1), ("target", "middle", 2)], "kind string, label string, code int")


def test_split_ranks_all_rows_of_a_label_and_carries_features(samples):
    found = features.stratified_split(samples, keep=features.FEATURES).toPandas()
    assert set(features.FEATURES) <= set(found.columns) and len(found) == 20_000
    order = samples.select("row_num", F.xxhash64(F.lit(features.SEED), "file_id", "row_num").alias("h")).toPandas()
    ranked = found.merge(order, on="row_num").sort_values("h")
    for label, quota in features.train_quotas(features.label_counts(samples)).items():
        assert ranked[ranked.next_state == label].split.tolist()[:quota] == ["train"] * quota
        assert set(ranked[ranked.next_state == label].split.tolist()[quota:]) == {"test"}
