"""Answer tables of plain-language questions about production.

A question is normalised (Unicode lower case, surrounding white space of
every kind removed) and gets the first intent, by rule number, with a phrase
that occurs anywhere in it. Matching is a chain of `contains` tests: a
projection, with no shuffle and no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.text import normalise_question

# Intents in priority order, each with the phrases that select it.
INTENT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("top_defect_machine", ("highest defects", "most defects")),
    ("avg_output_by_machine", ("average output by machine",)),
    ("defect_rate_by_shift", ("defect rate by shift",)),
    ("defective_avg_temp", ("average temperature for defective batches",
                            "defective batches temperature")),
    ("units_by_plant", ("produced units by plant", "plant performance")),
    ("defective_batches_sample", ("show defective batches",)),
    ("help", ("help",)),
)
UNKNOWN = "unknown"

# Intents answered by an analysis of current batches.
ANSWERED_INTENTS: tuple[str, ...] = tuple(name for name, _ in INTENT_RULES if name != "help")


def intent(question: Column | str,
           rules: tuple[tuple[str, tuple[str, ...]], ...] = INTENT_RULES) -> Column:
    """Intent of each question; null, empty and unmatched text is 'unknown'."""
    text = normalise_question(question)
    chain = None
    for name, phrases in rules:
        test = None
        for phrase in phrases:
            t = text.contains(phrase)
            test = t if test is None else (test | t)
        chain = F.when(test, F.lit(name)) if chain is None else chain.when(test, F.lit(name))
    return chain.otherwise(F.lit(UNKNOWN))


def question_intents(questions: DataFrame, id_col: str = "question_id",
                     text_col: str = "question") -> DataFrame:
    """question_id and intent for every question."""
    return questions.select(id_col, intent(F.col(text_col)).alias("intent"))


def attach_answers(intents: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per question and answer cell; a question whose intent has no
    answer rows (help, unknown, an empty result) gets one row, row_no 0.

    `answers` holds intent, row_no, column_name, num_value, text_value. Spark
    broadcasts it while it is small, so the questions are not shuffled, and
    otherwise splits popular intents.
    """
    joined = intents.join(answers, "intent", "left")
    return joined.select(
        "question_id", "intent",
        F.coalesce(F.col("row_no"), F.lit(0)).cast("int").alias("row_no"),
        "column_name", "num_value", "text_value")
