"""Prepare a corpus for training: filter, deduplicate, mix and encode.

`STAGES` lists the stages in order. Each takes (spark, docs, data_dir) and
returns a DataFrame; all but the last return the columns of the documents that
they keep. `docs` are documents as read from files, or of no file at all. `run`
applies them to the documents of a data folder and writes what each stage
returns, so a later failure or a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from batchlens.llm import exact_dedup, minhash, mixing, streaming_bpe, toxicity
from batchlens.llm.jobs import tokenizer_file
from batchlens.llm.words import word_count
from batchlens.sources.tables import read_table
from batchlens.storage import fresh_location


def _free_name(docs: DataFrame, name: str) -> str:
    """`name`, with as many underscores as it takes to differ from the columns of `docs`."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _with_rows(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column that names each row by its place in the files,
    also where ids repeat or are missing, and that column's name. Documents that
    come from no file are stored first."""
    row = _free_name(docs, "stored_row")
    place = F.concat_ws(":", "_metadata.file_path", "_metadata.row_index").alias(row)
    try:
        return docs.select("*", place), row
    except AnalysisException:
        folder = fresh_location(spark, "documents")
        docs.write.parquet(folder)
        return spark.read.parquet(folder).select("*", place), row


def _only(docs: DataFrame, kept: DataFrame, row: str) -> DataFrame:
    """The documents whose row is among `kept`."""
    return docs.join(kept.select(row), row, "left_semi").drop(row)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity models, learned from all labels, don't reject."""
    docs, row = _with_rows(spark, docs)
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    scores = toxicity.toxicity_scores(docs, "doc_id", "text", labels, key_col=row)
    return _only(docs, scores.filter("predicted = 0"), row)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with identical texts, that of the greatest id."""
    docs, row = _with_rows(spark, docs)
    keyed = docs.select(F.struct("doc_id", row).alias("key"), "text")
    return _only(docs, exact_dedup.exact_copies(keyed, "key", "text").filter("kept").select(f"key.{row}"), row)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, that of the smallest id; null comes last."""
    docs, row = _with_rows(spark, docs)
    keyed = docs.select(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", row).alias("key"), "text")
    return _only(docs, minhash.near_copies(keyed, "key", "text").filter("kept").select(f"key.{row}"), row)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: some not at all, some repeatedly."""
    columns, (docs, row) = docs.columns, _with_rows(spark, docs)
    mixed = mixing.mix(docs, "doc_id", "source", word_count(F.col("text")), key_col=row, content=F.xxhash64("text"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return docs.join(mixed.filter("copies > 0").select(row, copies.alias(_free_name(docs, "copy"))), row).select(columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of the documents, ready for training, and the texts that they decode to."""
    return streaming_bpe.encode_and_decode(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    folder = fresh_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
