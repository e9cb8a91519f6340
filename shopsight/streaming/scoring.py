"""Streaming churn scoring of ad-hoc requests, once per request id.

Requests are read as a stream; a resubmitted request id is dropped by
Structured Streaming's stateful de-duplication (first arrival wins, no
watermark, because ``requested_at`` may run backwards and must not cause
drops).  The saved model and its statistics are loaded once per job and
applied with the same functions as batch scoring; results are appended to
a Parquet sink whose commit log and checkpoint make restarts exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators.churn import ChurnModel
from shopsight.plans import churn as churn_plan
from shopsight.sources import read_table, table_path
from shopsight.streaming.ingest import extract_stream, stream_folder

RESULT_SCHEMA = "request_id bigint, probability_pct double, verdict string, risk_band string"


def start_scoring_stream(requests: DataFrame, model: ChurnModel, sink: str, checkpoint: str,
                         available_now: bool = True):
    scored = churn_plan.score_requests(requests, model)
    writer = scored.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def stream_scenario_scoring_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run (or resume) the scoring stream over ``scoring_requests``, return all results."""
    model = churn_plan.load_or_train(spark, data_dir)
    folder = stream_folder(spark, data_dir, "scenario_scoring", "scoring_requests", "customer_snapshot", "city_tiers")
    schema = read_table(spark, data_dir, "scoring_requests").schema
    requests = extract_stream(spark, table_path(data_dir, "scoring_requests"), schema)
    query = start_scoring_stream(requests, model, f"{folder}/table", f"{folder}/_checkpoint")
    query.awaitTermination()
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{folder}/table")
