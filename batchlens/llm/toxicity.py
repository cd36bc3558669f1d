"""Toxicity by two class-conditional Kneser-Ney models.

Both models give each word the chance that a text of their class holds it. As in
Kneser-Ney smoothing, words are counted by the number of different texts they
occur in, every count is discounted, and what the discount takes goes to one
distribution that both models share: how many texts of either class hold the
word. The discount is as large as chance makes a class's count stray from what the
shared counts predict. So the models agree on words that are rare or about as
common in both classes, and these cancel out; words that mark a class keep most of
their weight, also those of a dozen texts.

A text's evidence is the difference of the models' log-likelihoods per word.
A logistic curve, fitted on examples that the models have not seen, turns it
into a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.samples import labelled_texts
from batchlens.llm.words import record_batch, utf8

DISCOUNT = 0.75          # texts taken off every count, and
STANDARD_ERRORS = 3.0    # what chance explains
EXAMPLES_PER_CLASS = 4000
LONGEST_EXAMPLE = 20_000

_WORD = re.compile(r"[^\W\d_]+")


def words(text: bytes) -> list[str]:
    """Runs of letters, in lower case."""
    return _WORD.findall(text.decode().lower())


@dataclass
class ToxicityModel:
    """Log ratios of the words on which the models differ, and the logistic curve."""

    ratios: Mapping[str, float]
    slope: float = 0.0
    offset: float = 0.0

    def evidence(self, text: bytes) -> float:
        found = words(text)
        # An exact sum: sets have no fixed order.
        return math.fsum(self.ratios[w] for w in self.ratios.keys() & set(found)) / max(1, len(found))

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.evidence(text) + self.offset, -30, 30))))


def class_ratios(toxic: Sequence[bytes], ordinary: Sequence[bytes]) -> ToxicityModel:
    """Log of P(word | toxic) / P(word | ordinary) where the two differ."""
    counts = [Counter(w for t in texts for w in set(words(t))) for texts in (toxic, ordinary)]
    sizes = [len(toxic), len(ordinary)]
    ratios = {}
    for word in counts[0].keys() | counts[1].keys():
        shared = (counts[0][word] + counts[1][word]) / sum(sizes)
        likely = []
        for own, size, other in zip(counts, sizes, sizes[::-1]):
            expected = size * shared
            discount = DISCOUNT + STANDARD_ERRORS * math.sqrt(expected * other / sum(sizes))
            beyond = own[word] - expected
            kept = math.copysign(max(abs(beyond) - discount, 0.0), beyond)
            likely.append(shared + kept / (size + 0.5))
        if likely[0] != likely[1]:
            ratios[word] = math.log(likely[0] / likely[1])
    return ToxicityModel(ratios)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic regression (Newton steps)."""
    scale = np.std(x) or 1.0
    features = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (weight * (p - y)) + 1e-2 * w
        hessian = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return float(w[0] / scale), float(w[1])


def fit(examples: Sequence[tuple[int, bytes]], toxic_share: float) -> ToxicityModel:
    """Fit on (label, text) examples: every fourth one is kept for the curve.
    `toxic_share` is the share of toxic texts to expect. With fewer than two
    examples of a class, one for the models and one for the curve, every text
    scores the share; so it does when there are fewer than about 30 examples in
    all, too few for any word to be telling."""
    by_class = {c: [t for label, t in examples if label == c] for c in (1, 0)}
    toxic_share = min(max(toxic_share, 1e-3), 1 - 1e-3)
    prior = float(np.log(toxic_share / (1 - toxic_share)))
    if min(map(len, by_class.values())) < 2:
        return ToxicityModel({}, 0.0, prior)
    learn = {c: [t for i, t in enumerate(texts) if i % 4] for c, texts in by_class.items()}
    model = class_ratios(learn[1], learn[0])
    held = [(c, t) for c, texts in by_class.items() for t in texts[::4]]
    y = np.array([c for c, _ in held], float)
    share = np.where(y == 1, toxic_share / y.sum(), (1 - toxic_share) / (len(y) - y.sum())) * len(y)
    model.slope, model.offset = fit_logistic(np.array([model.evidence(t) for _, t in held]), y, share)
    return model


def toxicity_scores(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame,
                    examples_per_class: int = EXAMPLES_PER_CLASS, key_col: str | None = None) -> DataFrame:
    """Score every whole text: id, score (0 to 1) and predicted (score >= 0.5).

    `labels` has the columns id and label (1 toxic, 0 ordinary; others and
    nulls are ignored) of the texts to learn from, of which about
    `examples_per_class` per class are used. Null and empty texts have no
    evidence and score by the curve alone. Repeated rows score alike; null ids
    stay null; an empty table gives an empty result. With `key_col`, that
    column names the rows of the result in place of the id.
    """
    labels = labels.filter("label in (0, 1)").select("id", F.col("label").cast("int").alias("label"))
    examples = [(c, t.encode()) for c, t in
                labelled_texts(docs, id_col, text_col, labels, examples_per_class, LONGEST_EXAMPLE)]
    share = labels.agg(F.avg("label")).first()[0]
    model = docs.sparkSession.sparkContext.broadcast(fit(examples, 0.5 if share is None else share))
    schema = pa.schema([("score", pa.float64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = record_batch(schema, [model.value.score(t) for t in utf8(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), *scores.columns], names=["id", "score"])

    key_col = key_col or id_col
    rows = docs.select(F.col(key_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, score double").select(
        F.col("id").alias(key_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
