"""Streams that append one output row per arriving row: question intents and
request verdicts.

Each is a stateless projection from a file stream to a Parquet file sink. The
file sink commits a batch's files in its own log together with the source
offsets in the checkpoint, so after a stop the query resumes where it
stopped and no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from batchlens.operators.questions import question_intents
from batchlens.plans.modeling import score_requests
from batchlens.streaming.sources import file_stream

QUESTION_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("asked_at", T.TimestampNTZType()),
    T.StructField("question", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("furnace_temperature_c", T.DoubleType()),
    T.StructField("pressure_bar", T.DoubleType()),
    T.StructField("raw_material_quality", T.DoubleType()),
    T.StructField("line_speed_mps", T.DoubleType()),
    T.StructField("cooling_time_sec", T.DoubleType()),
    T.StructField("operator_shift", T.StringType()),
])


def run_to_end(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Run a stream from `checkpoint` until the input available now is processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("the stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()


def run_append(stream: DataFrame, target: str, checkpoint: str,
               timeout_s: float | None = None) -> None:
    """Append `stream` to Parquet files at `target` until the input available
    now is processed."""
    run_to_end(stream.writeStream.format("parquet").option("path", target).outputMode("append"),
               checkpoint, timeout_s)


def question_intent_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """question_id and intent of questions as they arrive."""
    return question_intents(file_stream(spark, source_dir, QUESTION_SCHEMA, file_glob,
                                        max_files_per_trigger))


def verdict_stream(spark: SparkSession, source_dir: str, model: PipelineModel,
                   file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Verdicts of scoring requests as they arrive, scored by `model`."""
    return score_requests(model, file_stream(spark, source_dir, REQUEST_SCHEMA, file_glob,
                                             max_files_per_trigger))
