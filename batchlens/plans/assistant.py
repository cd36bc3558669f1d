"""Question jobs: classify a question table and answer it from current batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import WHITESPACE_CLASS
from batchlens.operators import reports
from batchlens.operators.longform import to_long
from batchlens.operators.questions import (ANSWERED_INTENTS, INTENT_RULES, UNKNOWN,
                                           attach_answers, question_intents)
from batchlens.operators.versions import CURRENT_BATCHES_SQL, current_batches
from batchlens.plans.dashboard import long_form_sql
from batchlens.sources.tables import read_batches, read_questions
from batchlens.storage import fresh_location


def classify_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """question_id and intent of every question."""
    return question_intents(read_questions(spark, data_dir))


def answer_cells(current: DataFrame) -> DataFrame:
    """Each answered intent's analysis over `current`, in long form with
    numbers rounded half up to 4 dp: intent, row_no, column_name,
    num_value, text_value."""
    parts = []
    for name in ANSWERED_INTENTS:
        result = reports.ANALYSES[name](current)
        parts.append(to_long(result, reports.order_columns(name), num_scale=4)
                     .select(F.lit(name).alias("intent"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def answer_questions(spark: SparkSession, questions: DataFrame, batches: DataFrame,
                     location: str) -> DataFrame:
    """Answer every question from current batches; writes the answer cells and
    the answer table under `location` and returns the answer table.

    Current batches are reduced once, with the columns all analyses read,
    and stored; each analysis reads that table and runs once, however many
    questions ask for it.
    """
    needs = sorted({c for name in ANSWERED_INTENTS for c in reports.NEEDS[name]})
    current_batches(batches, ["batch_id", *needs]).write.mode("errorifexists") \
        .parquet(f"{location}/current_batches")
    current = spark.read.parquet(f"{location}/current_batches")
    answer_cells(current).write.mode("errorifexists").parquet(f"{location}/answer_cells")
    answers = spark.read.parquet(f"{location}/answer_cells")
    table = attach_answers(question_intents(questions), answers)
    table.write.mode("errorifexists").parquet(f"{location}/answers")
    return spark.read.parquet(f"{location}/answers")


def question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach to each question the result of its matched analysis."""
    return answer_questions(spark, read_questions(spark, data_dir), read_batches(spark, data_dir),
                            fresh_location(spark, "question_answers"))


def _intent_case() -> str:
    edges = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    text = f"regexp_replace(lower(question), '{edges}', '', 'g')"
    whens = []
    for name, phrases in INTENT_RULES:
        test = " OR ".join(f"contains({text}, '{p}')" for p in phrases)
        whens.append(f"WHEN {test} THEN '{name}'")
    return "CASE " + " ".join(whens) + f" ELSE '{UNKNOWN}' END"


# Reference SQL (DuckDB) of question_intents over the view `questions`.
QUESTION_INTENTS_SQL = f"SELECT question_id, {_intent_case()} AS intent FROM questions"

_ANSWER_CTES, _ANSWER_CELLS = long_form_sql(list(ANSWERED_INTENTS), "intent", num_scale=4)

# Reference SQL (DuckDB) of question_answers over the views `questions` and
# `batches`.
QUESTION_ANSWERS_SQL = (
    f"WITH current AS ({CURRENT_BATCHES_SQL}), {_ANSWER_CTES}, answers AS ({_ANSWER_CELLS}), "
    f"intents AS ({QUESTION_INTENTS_SQL}) "
    "SELECT i.question_id, i.intent, CAST(coalesce(a.row_no, 0) AS INTEGER) AS row_no, "
    "a.column_name, a.num_value, a.text_value FROM intents i LEFT JOIN answers a ON a.intent = i.intent")
