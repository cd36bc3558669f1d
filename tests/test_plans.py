"""Physical plans: pruned scans, pushed filters, no Python in the hot path."""

from __future__ import annotations

from batchlens.plans import assistant, dashboard, loading, modeling


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(dashboard.total_defects_by_machine(spark, sf001))
    assert "ReadSchema: struct<batch_id:bigint,machine_id:string,defect_flag:bigint,recorded_at:timestamp_ntz>" in plan
    assert "partial_max" in plan and "partial_sum" in plan


def test_preview_pushes_cutoff_to_scan(spark, sf001):
    plan = _plan(dashboard.preview(spark, sf001))
    assert "LessThanOrEqual(batch_id,ScalarSubquery" in plan


def test_no_python_udfs(spark, sf001):
    jobs = [dashboard.avg_output_by_machine(spark, sf001), loading.csv_scan(spark, sf001),
            loading.batch_latest_versions(spark, sf001), assistant.classify_questions(spark, sf001),
            modeling.seeded_labels(spark, sf001), modeling.exact_test_split(spark, sf001),
            dashboard.numeric_summary(spark, sf001)]
    for df in jobs:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_question_answers_broadcast_answers(spark, sf001, scratch):
    from batchlens.operators.questions import attach_answers, question_intents
    questions = spark.read.parquet(f"{sf001}/questions.parquet")
    answers = spark.createDataFrame([("help", 1, "x", 1.0, None)],
                                    "intent string, row_no int, column_name string, num_value double, text_value string")
    path = f"{scratch}/few-answers"
    answers.write.parquet(path)
    plan = _plan(attach_answers(question_intents(questions), spark.read.parquet(path)))
    assert "BroadcastHashJoin" in plan


def test_sql_query_reads_only_named_columns(spark, sf001):
    from batchlens.plans.loading import sql_query
    result = sql_query(spark, sf001, "SELECT machine_id, SUM(defect_flag) AS n FROM production GROUP BY machine_id")
    schema = _plan(result).split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in schema.split(",")} == {"batch_id", "machine_id", "defect_flag", "recorded_at"}
