"""Count the tokens of every text with a two-tier lookup and no shuffle of words.

First tier: a table of the corpus' frequent words and their token counts,
broadcast to every task. It comes from mergeable frequent-item summaries: each
task reduces its words to one row of at most `FREQUENT_WORDS` counters, and the
rows are merged in a tree. Second tier: words outside the table are encoded
once per Python worker and kept in its bounded cache. The table only saves
work; counts are the same without it.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.word_encoder import LONGEST_CACHED, word_encoder
from batchlens.llm.words import record_batch, utf8
from batchlens.storage import ensure_checkpoint_dir

FREQUENT_WORDS = 1 << 15
FAN_IN = 32

_SUMMARY = "words array<binary>, counts array<long>"


def _shrink(counts: Counter, most: int) -> None:
    """Misra-Gries step: subtract the count of the (most + 1)-th word from all
    and drop what reaches zero, so a word above 1/most of all words stays."""
    if len(counts) <= most:
        return
    cut = sorted(counts.values(), reverse=True)[most]
    for word in [w for w, n in counts.items() if n <= cut]:
        del counts[word]
    for word in counts:
        counts[word] -= cut


def _summary(counts: Counter) -> pd.DataFrame:
    _shrink(counts, FREQUENT_WORDS)
    return pd.DataFrame({"words": [list(counts)], "counts": [list(counts.values())]})


def frequent_words(docs: DataFrame, text_col: str, tokenizer_path: str) -> list[bytes]:
    """At most FREQUENT_WORDS words, among them every word that makes up more
    than 1/FREQUENT_WORDS of all words."""
    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, encoder = Counter(), word_encoder(tokenizer_path)
        for batch in batches:
            for text in utf8(batch.column(0)):
                counts.update(encoder.words(text))
                if len(counts) > 16 * FREQUENT_WORDS:
                    _shrink(counts, FREQUENT_WORDS)
        for word in [w for w in counts if len(w) > LONGEST_CACHED]:
            del counts[word]
        yield pa.RecordBatch.from_pandas(_summary(counts), schema=schema)

    def merge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in frames:
            for words, numbers in zip(frame["words"], frame["counts"]):
                counts.update(dict(zip(words, map(int, numbers))))
                _shrink(counts, FREQUENT_WORDS)
        yield _summary(counts)

    schema = pa.schema([("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64()))])
    rows = docs.select(text_col).mapInArrow(summarise, _SUMMARY).checkpoint()
    parts = rows.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // FAN_IN)
        rows = rows.repartition(parts).mapInPandas(merge, _SUMMARY).checkpoint()
    return list(itertools.chain.from_iterable(r["words"] for r in rows.select("words").collect()))


def token_counts(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str) -> DataFrame:
    """id, n_bytes and n_tokens of every row, without added special tokens.

    `tokenizer_path` is a `tokenizers` file that gives no tokens to white
    space; executors read it under the same path. A null or empty text has no
    bytes and no tokens. Repeated rows are counted each; null ids stay null;
    texts of any length are counted whole; an empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    encoder = word_encoder(tokenizer_path)
    table = spark.sparkContext.broadcast(
        {bytes(w): len(encoder[bytes(w)]) // 4 for w in frequent_words(docs, text_col, tokenizer_path)})
    schema = pa.schema([("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rare = table.value.get, word_encoder(tokenizer_path)
        for batch in batches:
            sizes, tokens = [], []
            for text in utf8(batch.column(1)):
                words = rare.words(text)
                found = list(map(frequent, words))
                if None in found:
                    misses = [w for w, n in zip(words, found) if n is None]
                    total = sum(filter(None, found)) + sum(map(len, map(rare.__getitem__, misses))) // 4
                else:
                    total = sum(found)
                sizes.append(len(text))
                tokens.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *record_batch(schema, sizes, tokens).columns],
                names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(count, f"id {dict(rows.dtypes)['id']}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
