"""Question intents and answers."""

from __future__ import annotations

import pytest

from batchlens.operators.questions import question_intents
from batchlens.plans import assistant
from helpers import duck, multiset

# Questions made up for the test, with the intent each must get.
CASES = [
    ("Which machine has the highest defects?", "top_defect_machine"),
    ("Show defect rate by shift", "defect_rate_by_shift"),
    ("Show average output by machine", "avg_output_by_machine"),
    ("Average temperature for defective batches", "defective_avg_temp"),
    ("Produced units by plant", "units_by_plant"),
    ("Show defective batches", "defective_batches_sample"),
    ("\tMOST DEFECTS?", "top_defect_machine"),
    ("plant performance", "units_by_plant"),
    ("show defective batches temperature", "defective_avg_temp"),
    ("defect rate by shift and most defects", "top_defect_machine"),
    ("help", "help"),
    ("that was unhelpful", "help"),
    ("help: plant performance", "units_by_plant"),
    ("Total defects by machine", "unknown"),
    ("most  defects", "unknown"),
    ("", "unknown"),
    (None, "unknown"),
    (" 　 Plant Performance \r\n", "units_by_plant"),
    ("   \t ", "unknown"),
    ("ＰＬＡＮＴ performance", "unknown"),
]


def test_cases(spark):
    df = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(CASES)], "question_id bigint, question string")
    got = {r.question_id: r.intent for r in question_intents(df).collect()}
    assert [got[i] for i in range(len(CASES))] == [intent for _, intent in CASES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = assistant.classify_questions(spark, data_dir)
    want = duck(data_dir).execute(assistant.QUESTION_INTENTS_SQL).fetchall()
    assert multiset(got.collect()) == multiset(want)


def test_answers(spark, sf001, scratch):
    from batchlens.plans import dashboard
    questions = spark.createDataFrame(
        [(1, "help"), (2, "most defects"), (3, "most defects"), (4, "plant performance"),
         (5, "Average temperature for defective batches"), (6, "what?")],
        "question_id bigint, question string")
    batches = spark.read.parquet(f"{sf001}/batches.parquet")
    out = assistant.answer_questions(spark, questions, batches, f"{scratch}/answers").collect()
    by_q = {}
    for r in out:
        by_q.setdefault(r.question_id, []).append(r)
    assert [(r.row_no, r.column_name, r.num_value, r.text_value) for r in by_q[1]] == [(0, None, None, None)]
    assert [(r.row_no, r.column_name, r.num_value, r.text_value) for r in by_q[6]] == [(0, None, None, None)]
    top = dashboard.top_defect_machine(spark, sf001).collect()[0]
    cells = {r.column_name: (r.num_value, r.text_value) for r in by_q[2]}
    assert cells == {"machine_id": (None, top.machine_id), "total_defects": (float(top.total_defects), None)}
    assert len(by_q[3]) == len(by_q[2])
    plants = dashboard.units_by_plant(spark, sf001).collect()
    assert len(by_q[4]) == 2 * len(plants)
    first = [r for r in by_q[4] if r.row_no == 1]
    assert {r.column_name: (r.num_value, r.text_value) for r in first}["plant_id"] == (None, plants[0].plant_id)
    temp = dashboard.defective_avg_temp(spark, sf001).collect()[0].avg_temp
    assert [(r.row_no, r.num_value) for r in by_q[5]] == [(1, temp)]


def test_answers_round_to_four_places(spark, sf001, scratch):
    questions = spark.createDataFrame([(1, "defect rate by shift")], "question_id bigint, question string")
    batches = spark.read.parquet(f"{sf001}/batches.parquet")
    out = assistant.answer_questions(spark, questions, batches, f"{scratch}/answers4").collect()
    for r in out:
        if r.num_value is not None:
            assert round(r.num_value, 4) == r.num_value
