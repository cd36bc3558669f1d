"""File stream sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in `source_dir` as a stream; with `file_glob` only
    files whose name matches it and files in folders whose name does, since a table
    may be one file or a folder of them. Files are taken oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Braces make a plain name a pattern too; Spark streams a single file only by pattern.
    return reader.parquet(source_dir if file_glob is None else f"{source_dir.rstrip('/')}/{{{file_glob}}}")
