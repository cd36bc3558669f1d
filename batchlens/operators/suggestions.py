"""The known phrase that a text comes closest to, misspelt or reworded.

A phrase may occur anywhere in the text with a few characters inserted, deleted
or replaced. If it does with k edits, at least one of k + 1 pieces of the phrase
occurs unchanged, so a plain search for the pieces leaves only few texts to
compare. Those are compared in one pass over their characters, with the whole
column of the edit table held in the bits of one number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOWED = 5   # one edit per so many characters of the phrase


def pieces(phrase: str, allowed: int = ALLOWED) -> list[str]:
    """The phrase in one piece more than it may have edits."""
    count = len(phrase) // allowed + 1
    edges = [len(phrase) * i // count for i in range(count + 1)]
    return [phrase[a:b] for a, b in zip(edges, edges[1:])]


def fewest_edits(phrase: str, text: str) -> int:
    """The fewest edits that turn `phrase` into some unbroken stretch of `text`."""
    if not phrase:
        return 0
    places: dict[str, int] = {}
    for i, c in enumerate(phrase):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(phrase)) - 1, 1 << len(phrase) - 1
    more, less, edits = every, 0, len(phrase)   # where the edit table's column goes up and down
    fewest = edits
    for c in text:
        same = places.get(c, 0)
        across = (((same & more) + more) ^ more) | same
        rises, falls = less | ~(across | more), more & across
        edits += bool(rises & last) - bool(falls & last)
        fewest = min(fewest, edits)
        rises, falls, down = rises << 1, falls << 1, same | less
        more, less = (falls | ~(down | rises)) & every, rises & down & every
    return fewest


def with_suggestions(texts: DataFrame, text_col: str, phrases: Sequence[tuple[str, str]],
                     allowed: int = ALLOWED) -> DataFrame:
    """`texts` plus phrase, intent and edits of the closest of `phrases`, (intent,
    phrase) pairs in order of preference. All three are null where no phrase is
    within one edit per `allowed` characters."""
    ranked = sorted(enumerate(phrases), key=lambda p: ([i for i, _ in phrases].index(p[1][0]), p[1][1]))
    names = [phrase for _, (_, phrase) in ranked]
    intents = [intent for _, (intent, _) in ranked]

    def may_hold(i: int) -> Column:
        found = F.lit(False)
        for piece in pieces(names[i], allowed):
            found = found | F.col(text_col).contains(piece)
        return F.when(found, F.lit(i))

    @F.pandas_udf("place int, edits int")
    def closest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, candidates in batches:
            best = []
            for t, own in zip(text, candidates):
                edits = [(fewest_edits(names[i], t), i) for i in own]
                edits = [(e, i) for e, i in edits if e <= len(names[i]) // allowed]
                best.append(min(edits, default=(None, None)))
            yield pd.DataFrame({"place": pd.array([i for _, i in best], "Int32"), "edits": pd.array([e for e, _ in best], "Int32")})

    candidates = texts.withColumn("_may", F.array_compact(F.array(*map(may_hold, range(len(names))))))
    # Only texts that hold a piece of a phrase are handed to Python.
    found = candidates.filter(F.size("_may") > 0).withColumn("_found", closest(text_col, "_may")).select(
        *texts.columns, F.col("_found.place").alias("_place"), F.col("_found.edits").alias("edits"))
    others = candidates.filter(F.size("_may") == 0).select(
        *texts.columns, F.lit(None).cast("int").alias("_place"), F.lit(None).cast("int").alias("edits"))
    name = lambda of: F.get(F.lit(of), F.col("_place"))
    return found.unionByName(others).select(*texts.columns, name(names).alias("phrase"), name(intents).alias("intent"), "edits")
