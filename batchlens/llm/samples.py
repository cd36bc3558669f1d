"""Bounded samples of labelled texts for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame, per_class: int,
                   longest: int) -> list[tuple[object, str]]:
    """About `per_class` distinct (label, text) examples per label, or all if there are fewer.

    `labels` has the columns id and label. Examples are chosen by a hash of
    their id, so reruns agree and no task ranks a whole class; texts above
    `longest` characters are no examples. The driver receives about labels x
    per_class x longest characters at most.
    """
    labels = labels.filter("id is not null and label is not null")
    shares = [(r["label"], min(1.0, per_class / r["count"])) for r in labels.groupBy("label").count().collect()]
    kind = dict(labels.dtypes)["label"]
    share = docs.sparkSession.createDataFrame(shares, f"label {kind}, share double")
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = labels.join(share, "label").filter(place <= F.col("share")).select("id", "label")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(
        F.length("text").between(1, longest))
    rows = texts.join(F.broadcast(chosen), "id").select("label", "text").collect()
    return sorted({(r["label"], r["text"]) for r in rows}, key=lambda r: (str(r[0]), r[1]))
