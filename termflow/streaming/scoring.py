"""Continuous request scoring with Structured Streaming.

The model is loaded once on the driver; every micro-batch is scored by the
batch job's own expressions and written to a folder named by the batch id.  A
restarted query resumes from its offsets, and a batch that runs again overwrites its
folder, so no response is lost or written twice.  Scoring is stateless, so late
rows need no watermark.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termflow.operators import requests

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, client string, body string"


def read_request_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests arriving as Parquet files in ``folder``."""
    r = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def start_scoring(stream: DataFrame, model: PipelineModel, labels: list[str], out_path: str,
                  checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Score a request stream and append the responses to ``out_path``."""
    def score_batch(batch: DataFrame, batch_id: int) -> None:
        requests.write_responses(batch, model, labels, os.path.join(out_path, f"batch={batch_id}"))

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score_batch)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_responses(spark: SparkSession, out_path: str) -> DataFrame:
    """The responses of all finished batches."""
    return spark.read.parquet(out_path).drop("batch")
