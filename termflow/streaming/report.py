"""An hourly report of the scoring service, kept current while requests arrive.

Requests can arrive days late and be sent again at any time, so no watermark
may close an hour.  Each micro-batch therefore stores the requests it saw
(their key, a digest of the body and the outcome, never the body), ordered by
hour, and counts only the hours it touched anew.  Both tables are written to
folders named by the batch, which a replay overwrites; readers take the latest
count of every hour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termflow.operators.requests import parse_request_body, validation
from termflow.session import bounded_broadcast, spread

SEEN_SCHEMA = "hour timestamp, client string, request_id bigint, received_at timestamp, digest string, error string, n bigint"
REPORT_SCHEMA = "client string, hour timestamp, n_rows bigint, n_requests bigint, n_rejected bigint, main_error string"
REQUEST = ("hour", "client", "request_id", "received_at", "digest")
MAX_HOURS_BROADCAST = 1_000_000


def distinct_requests(rows: DataFrame) -> DataFrame:
    """One row per request, sent once or often: its hour (UTC), outcome and number of rows.

    Bodies are judged where they are read, so that only their digests are shuffled.
    """
    hour = F.window("received_at", "1 hour")["start"].alias("hour")
    judged = spread(rows).select("*", parse_request_body("body").alias("p")).select(
        hour, "client", "request_id", "received_at", F.sha2("body", 256).alias("digest"), validation(F.col("p"))[1].alias("error")
    )
    return judged.groupBy(*REQUEST).agg(F.min("error").alias("error"), F.count(F.lit(1)).alias("n"))


def hourly_report(requests: DataFrame) -> DataFrame:
    """Rows, different requests, rejections and their main cause by client and hour.

    ``requests`` has the columns of ``distinct_requests``; a request may be in it several times.
    """
    each = requests.groupBy(*REQUEST).agg(F.min("error").alias("error"), F.sum("n").alias("n"))
    causes = each.groupBy("client", "hour", "error").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"))
    rejected = F.col("error").isNotNull()
    main = F.min(F.when(rejected, F.struct((-F.col("k")).alias("k"), "error")))
    return causes.groupBy("client", "hour").agg(
        F.sum("n").alias("n_rows"), F.sum("k").alias("n_requests"),
        F.coalesce(F.sum(F.when(rejected, F.col("k"))), F.lit(0)).cast("long").alias("n_rejected"), main["error"].alias("main_error"),
    )


def report_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add one micro-batch to the report; requests without a time belong to no hour."""
    spark = batch.sparkSession
    seen = os.path.join(out_dir, "seen")
    own = f"{seen}/batch={batch_id}"
    distinct_requests(batch.filter("received_at is not null")).repartitionByRange("hour", "client", "request_id").sortWithinPartitions(
        "hour").write.mode("overwrite").parquet(own)
    hours = spark.read.schema(SEEN_SCHEMA).parquet(own).select("hour").distinct()
    first, last = hours.agg(F.min("hour"), F.max("hour")).first()
    held = spark.read.schema(f"{SEEN_SCHEMA}, batch long").parquet(seen).filter(F.col("batch") <= batch_id)
    # the range reaches the scan, which skips the other hours
    near = held.filter(F.col("hour").between(first, last) if first else F.lit(False))
    touched = near.join(bounded_broadcast(hours, MAX_HOURS_BROADCAST), "hour", "left_semi")
    hourly_report(touched).write.mode("overwrite").parquet(f"{out_dir}/hours/batch={batch_id}")


def start_report(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the report under ``out_dir`` current with a stream of requests."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, i: report_batch(df, i, out_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report as of the last finished batch."""
    counts = spark.read.schema(f"{REPORT_SCHEMA}, batch long").parquet(f"{out_dir}/hours")
    names = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
    latest = counts.groupBy("client", "hour").agg(F.max(F.struct("batch", *names[2:])).alias("r"))
    return latest.select("client", "hour", *(F.col(f"r.{c}").alias(c) for c in names[2:]))
