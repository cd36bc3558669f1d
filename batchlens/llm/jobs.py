"""Corpus jobs: each reads its table from a data folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm import (exact_dedup, fill_in_middle, hamming, language, lattice, minhash, mixing, streaming_bpe,
                           token_counts, token_files, toxicity, vector_codes, warc)
from batchlens.llm.words import fold, word_count
from batchlens.sources.tables import read_table
from batchlens.storage import checkpoint_root, fresh_location

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 1


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document so that the sources meet their target weights."""
    documents = read_table(spark, data_dir, "documents")
    mixed = mixing.mix(documents, "doc_id", "source", word_count(F.col("text")))
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with identical texts and which of them stays."""
    return exact_dedup.exact_copies(read_table(spark, data_dir, "documents"), "doc_id", "text").withColumnRenamed(
        "digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their five-word shingles."""
    return minhash.near_copies(read_table(spark, data_dir, "documents"), "doc_id", "text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    counts = token_counts.token_counts(read_table(spark, data_dir, "documents"), "doc_id", "text",
                                       tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def binary_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as flat token files in id order and read them back."""
    folder = token_files.new_folder(checkpoint_root(spark))
    token_files.write_tokens(read_table(spark, data_dir, "documents"), "doc_id", "text",
                             tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT, folder)
    return token_files.read_tokens(spark, folder).withColumnRenamed("id", "doc_id")


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    coded = streaming_bpe.encode_and_decode(read_table(spark, data_dir, "documents"), "doc_id", "text",
                                            tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.95 or more, and their components."""
    return hamming.near_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out).select(
        F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    scores = toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), "doc_id", "text", labels)
    return scores.withColumn("held_out", held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the known ones."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = documents.filter(~held_out).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    return language.languages(documents, "doc_id", "text", labels).withColumn("held_out", held_out)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under models of nine tenths of them."""
    held_out = fold(F.col("doc_id"), 10) == 0
    scores = lattice.text_likelihood(read_table(spark, data_dir, "documents"), "doc_id", "text", ~held_out,
                                     tokenizer_file("piece_bpe_32k.model"))
    return scores.withColumn("held_out", held_out)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, and how far they lie from the originals."""
    coded = vector_codes.compress(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
    return vector_codes.error_by_label(coded, "label")


def filled_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents with their middle at the end, and of the originals restored from them."""
    filled = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return fill_in_middle.restore(filled, keep_texts=False)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, equal ones once, and read the archives back."""
    folder = fresh_location(spark, "web_archives")
    warc.write_archives(warc.archive_records(read_table(spark, data_dir, "pages"), "page_id", "url", "html"), folder)
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    # What a response holds is measured anew; a revisit has only its headers.
    digest = F.coalesce(F.sha1("payload"), F.col("payload_digest"))
    length = F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes"))
    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), length.alias("payload_bytes"), digest.alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
