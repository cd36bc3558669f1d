"""Streaming jobs over the tables of a data folder.

Each job streams its table from the data folder through to the end (an
available-now trigger) and returns the target table. Target and checkpoint are
new folders under shared storage unless they are given; given those of an
earlier run, a current-state job continues from its last committed offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import reports
from batchlens.plans.modeling import load_or_fit
from batchlens.sources.tables import table_path
from batchlens.storage import fresh_location, stream_checkpoint
from batchlens.streaming.appends import question_intent_stream, run_append, verdict_stream
from batchlens.streaming.current_state import current_state, run_current_state


def table_file(data_dir: str, name: str) -> str:
    """File name pattern of table `name` inside the data folder."""
    return table_path(data_dir, name).rsplit("/", 1)[-1]


def incremental_batch_load(spark: SparkSession, data_dir: str, target: str | None = None,
                           checkpoint: str | None = None, name: str = "incremental_batch_load") -> DataFrame:
    """Stream batch versions into the current-state table by batch_id."""
    target = target or fresh_location(spark, name)
    run_current_state(spark, data_dir, target, checkpoint or stream_checkpoint(spark, name),
                      file_glob=table_file(data_dir, "batches"))
    return current_state(spark, target)


def stream_defects_by_machine(spark: SparkSession, data_dir: str, target: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Defects per machine kept current as batch versions stream in."""
    return reports.total_defects_by_machine(
        incremental_batch_load(spark, data_dir, target, checkpoint, "stream_defects_by_machine"))


def stream_production_kpis(spark: SparkSession, data_dir: str, target: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Headline production figures kept current as batch versions stream in."""
    return reports.production_kpis(
        incremental_batch_load(spark, data_dir, target, checkpoint, "stream_production_kpis"))


def stream_question_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify questions as they arrive into an intent table."""
    target = fresh_location(spark, "stream_question_intents")
    run_append(question_intent_stream(spark, data_dir, table_file(data_dir, "questions")), target,
               stream_checkpoint(spark, "stream_question_intents"))
    return spark.read.parquet(target)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score scoring requests as they arrive with the saved dashboard forest."""
    model = load_or_fit(spark, data_dir)
    target = fresh_location(spark, "stream_score_requests")
    run_append(verdict_stream(spark, data_dir, model,
                              table_file(data_dir, "scoring_requests")), target,
               stream_checkpoint(spark, "stream_score_requests"))
    return spark.read.parquet(target)
