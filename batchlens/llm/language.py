"""Language identification in two steps: the family first, then the language.

Texts are described by the frequencies of their hashed three-byte runs. Linear
support vector machines, one for each pair of classes, first decide between
language families and then between the languages of the chosen family, where
they can weigh exactly what tells close relatives apart.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.samples import labelled_texts
from batchlens.llm.words import record_batch

UNDETERMINED = "und"
BUCKETS = 4096
EXAMPLES_PER_LANGUAGE = 1000
LONGEST_EXAMPLE = 20_000

# Families by ISO 639-1 code. A language outside them is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def describe(text: str) -> np.ndarray:
    """Square roots of the shares of hashed three-byte runs: a vector of length 1."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    runs = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
    return np.sqrt(np.bincount((runs ^ (runs >> 15)) % BUCKETS, minlength=BUCKETS) / len(runs))


def fit_svm(x: np.ndarray, y: np.ndarray, strength: float = 1e-4, rounds: int = 300) -> np.ndarray:
    """Weights (the last one is the offset) of a linear support vector machine
    with squared hinge loss, classes weighted evenly, by accelerated descent."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
    w = before = np.zeros(x.shape[1])
    for k in range(rounds):
        ahead = w + k / (k + 3) * (w - before)
        gap = np.maximum(0, 1 - y * (x @ ahead))
        before, w = w, ahead - 0.25 * (strength * ahead - 2 * x.T @ (share * y * gap))
    return w


class PairwiseMachines:
    """One machine for each pair of classes; the class with most won margin wins."""

    def __init__(self, x: np.ndarray, labels: Sequence[str]):
        labels = np.array(labels)
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(itertools.combinations(range(len(self.classes)), 2))
        weights = []
        for a, b in self.pairs:
            of_a, of_b = labels == self.classes[a], labels == self.classes[b]
            weights.append(fit_svm(x[of_a | of_b], np.where(of_a[of_a | of_b], 1.0, -1.0)))
        self.weights = np.array(weights).reshape(len(self.pairs), x.shape[1] + 1)

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class and how sure it is: its least chance in any of its pairs."""
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        won, least = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for (a, b), m in zip(self.pairs, margins):
            won[a] += np.clip(m, -1, 1)
            won[b] -= np.clip(m, -1, 1)
            least[a], least[b] = min(least[a], m), min(least[b], -m)
        best = int(np.argmax(won))
        return self.classes[best], float(1 / (1 + np.exp(-4 * np.clip(least[best], -7, 7))))


class LanguageModel:
    def __init__(self, examples: Sequence[tuple[str, str]], families: Mapping[str, Sequence[str]] = FAMILIES):
        family_of = {language: name for name, members in families.items() for language in members}
        x = np.array([describe(t) for _, t in examples]).reshape(len(examples), BUCKETS)
        languages = np.array([language for language, _ in examples], dtype=object)
        groups = np.array([family_of.get(language, language) for language in languages], dtype=object)
        self.family = PairwiseMachines(x, groups)
        self.within = {g: PairwiseMachines(x[groups == g], languages[groups == g]) for g in self.family.classes}

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not has_letter(text) or not self.family.classes:
            return UNDETERMINED, 0.0
        x = describe(text)
        family, sure = self.family.predict(x)
        language, within = self.within[family].predict(x)
        return language, sure * within


def languages(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame,
              families: Mapping[str, Sequence[str]] = FAMILIES,
              examples_per_language: int = EXAMPLES_PER_LANGUAGE) -> DataFrame:
    """The language of every whole text: id, lang_pred, score (0 to 1).

    `labels` has the columns id and label, the known languages of the texts to
    learn from; about `examples_per_language` per language are used. Texts
    that are null or have no letter, and all texts if there is nothing to learn
    from, are `und` with score 0. Repeated rows get the same answer; null ids
    stay null; an empty table gives an empty result.
    """
    examples = labelled_texts(docs, id_col, text_col, labels, examples_per_language, LONGEST_EXAMPLE)
    examples = [(language, text) for language, text in examples if has_letter(text)]
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(examples, families))
    schema = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(t) for t in batch.column(1).to_pylist()]
            columns = record_batch(schema, [f[0] for f in found], [f[1] for f in found]).columns
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", *schema.names])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, lang_pred string, score double").withColumnRenamed(
        "id", id_col)
