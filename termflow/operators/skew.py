"""How far the values a service is asked about lie from those its model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termflow.session import reliable_checkpoint


def _long_form(rows: DataFrame, features: tuple[str, ...], served: bool) -> DataFrame:
    pairs = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))
    return rows.select(F.inline(pairs)).withColumn("served", F.lit(served))


def serving_skew(served: DataFrame, learned: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """One row per feature: requests, those outside the learned range, and the distance of both distributions.

    The distance is the largest difference between the shares of both sides that are
    not above some number; it is null without requests.  Equal values are
    counted first.  The distinct ones are sorted by range, and each range adds the
    totals of those before it, so no task sees a whole feature.
    """
    values = _long_form(served, features, True).unionByName(_long_form(learned, features, False))
    counts = values.groupBy("feature", "value").agg(F.count_if("served").alias("asked"), F.count_if(~F.col("served")).alias("known"))
    ranged = reliable_checkpoint(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()))

    seen = F.when(F.col("known") > 0, F.col("value"))
    parts = ranged.groupBy("feature", "part").agg(
        F.sum("asked").alias("asked"), F.sum("known").alias("known"), F.min(seen).alias("low"), F.max(seen).alias("high")
    )
    whole = Window.partitionBy("feature")  # one row for each range
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "feature", "part",
        *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("asked", "known")),
        *(F.sum(c).over(whole).alias(f"n_{c}") for c in ("asked", "known")),
        F.min("low").over(whole).alias("low"), F.max("high").over(whole).alias("high"),
    )
    inside = Window.partitionBy("feature", "part").orderBy("value")

    def share(side: str) -> Column:
        passed = F.col(f"{side}_before") + F.sum(side).over(inside)
        return F.try_divide(passed, F.col(f"n_{side}"))

    outside = (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    return (
        ranged.join(parts, ["feature", "part"])
        .select("feature", "asked", outside.alias("outside"), F.abs(share("asked") - share("known")).alias("distance"))
        .groupBy("feature")
        .agg(F.sum("asked").alias("n_requests"), F.coalesce(F.sum(F.when(F.col("outside"), F.col("asked"))), F.lit(0)).alias("n_outside"),
             F.max("distance").alias("distance"))
    )
