"""Streams: increments, restarts, corrections and late rows."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from batchlens.operators import reports
from batchlens.operators.questions import question_intents
from batchlens.operators.versions import current_batches
from batchlens.plans import streams
from batchlens.streaming.appends import QUESTION_SCHEMA, REQUEST_SCHEMA, question_intent_stream, run_append
from batchlens.streaming.current_state import current_state, run_current_state
from helpers import batch_rows, multiset


def _split_into_files(spark, df, folder, parts, order):
    """Append `df` to `folder` as `parts` files, one per slice of `order`,
    oldest slice first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_current_state_survives_restarts(spark, odd, scratch):
    batches = spark.read.parquet(f"{odd}/batches.parquet")
    source = _split_into_files(spark, batches, f"{scratch}/feed-{uuid.uuid4().hex}", 6,
                               ["recorded_at", "batch_id"])
    target = f"{scratch}/state-{uuid.uuid4().hex}"
    checkpoint = f"{scratch}/ckpt-{uuid.uuid4().hex}"
    # Two files per run: three stops and restarts on the same checkpoint.
    for _ in range(3):
        run_current_state(spark, source, target, checkpoint, max_files_per_trigger=1)
    expected = current_batches(batches)
    current = current_state(spark, target)
    assert multiset(current.collect()) == multiset(expected.collect())
    for report in (reports.total_defects_by_machine, reports.production_kpis):
        assert report(current).collect() == report(expected).collect()
    # Running again with nothing new changes nothing.
    run_current_state(spark, source, target, checkpoint, max_files_per_trigger=1)
    assert current_state(spark, target).count() == expected.count()


def test_correction_moves_batch_between_machines(spark, scratch):
    from helpers import batch_rows
    t = dt.datetime(2024, 5, 1)
    first = batch_rows(spark, [{"batch_id": 1, "machine_id": "M1", "defect_flag": 1, "recorded_at": t},
                               {"batch_id": 2, "machine_id": "M1", "defect_flag": 1, "recorded_at": t}])
    later = batch_rows(spark, [
        {"batch_id": 1, "machine_id": "M2", "defect_flag": 1, "recorded_at": t + dt.timedelta(days=1)},
        # an older version of batch 2 arriving late changes nothing
        {"batch_id": 2, "machine_id": "M3", "defect_flag": 0, "recorded_at": t - dt.timedelta(days=1)},
    ])
    source = f"{scratch}/corr-{uuid.uuid4().hex}"
    first.coalesce(1).write.parquet(source)
    target = f"{scratch}/corr-state-{uuid.uuid4().hex}"
    ckpt = f"{scratch}/corr-ckpt-{uuid.uuid4().hex}"
    run_current_state(spark, source, target, ckpt)
    later.coalesce(1).write.mode("append").parquet(source)
    run_current_state(spark, source, target, ckpt)
    got = {r.machine_id: r.total_defects for r in reports.total_defects_by_machine(current_state(spark, target)).collect()}
    assert got == {"M1": 1, "M2": 1}


def test_question_stream_no_loss_no_doubles(spark, odd, scratch):
    questions = spark.read.parquet(f"{odd}/questions.parquet")
    source = _split_into_files(spark, questions, f"{scratch}/q-{uuid.uuid4().hex}", 4, ["asked_at", "question_id"])
    target = f"{scratch}/q-out-{uuid.uuid4().hex}"
    ckpt = f"{scratch}/q-ckpt-{uuid.uuid4().hex}"
    for _ in range(3):
        run_append(question_intent_stream(spark, source, max_files_per_trigger=2), target, ckpt)
    got = spark.read.parquet(target)
    assert got.count() == questions.count()
    assert multiset(got.collect()) == multiset(question_intents(questions).collect())


def test_unfinished_and_repeated_increments_change_nothing(spark, scratch):
    from helpers import batch_rows
    feed = batch_rows(spark, [{"batch_id": i, "defect_flag": i % 2} for i in range(1, 9)])
    source = f"{scratch}/unc-{uuid.uuid4().hex}"
    feed.coalesce(1).write.parquet(source)
    target = f"{scratch}/unc-state-{uuid.uuid4().hex}"
    run_current_state(spark, source, target, f"{scratch}/unc-ckpt-{uuid.uuid4().hex}")
    before = multiset(current_state(spark, target).collect())
    # A micro-batch that is repeated after a failure appends its rows again.
    feed.write.mode("append").parquet(target)
    # Made-up rows of a write that died before it was committed; they must not count.
    junk = batch_rows(spark, [{"batch_id": 1, "defect_flag": 1, "machine_id": "M9", "recorded_at": dt.datetime(2025, 1, 1)}])
    junk.write.parquet(f"{target}/_temporary/0")
    assert multiset(current_state(spark, target).collect()) == before
    assert reports.production_kpis(current_state(spark, target)).collect()[0].total_batches == 8


def test_request_stream_matches_batch_scoring(spark, sf0001, scratch):
    from batchlens.plans.modeling import load_or_fit, score_requests
    from batchlens.streaming.appends import verdict_stream
    requests = spark.read.parquet(f"{sf0001}/scoring_requests.parquet")
    source = _split_into_files(spark, requests, f"{scratch}/r-{uuid.uuid4().hex}", 3,
                               ["requested_at", "request_id"])
    model = load_or_fit(spark, sf0001)
    target = f"{scratch}/r-out-{uuid.uuid4().hex}"
    ckpt = f"{scratch}/r-ckpt-{uuid.uuid4().hex}"
    for _ in range(2):
        run_append(verdict_stream(spark, source, model, max_files_per_trigger=2), target, ckpt)
    got = spark.read.parquet(target)
    assert got.count() == requests.count()
    assert multiset(got.collect()) == multiset(score_requests(model, requests).collect())


def test_target_continues_under_new_checkpoint_and_partition_setting(spark, scratch):
    from helpers import batch_rows
    source, target = (f"{scratch}/moved-{n}-{uuid.uuid4().hex}" for n in ("feed", "state"))
    first = [{"batch_id": i, "produced_units": 1} for i in range(40)]
    batch_rows(spark, first).write.parquet(source)
    run_current_state(spark, source, target, f"{scratch}/moved-ckpt-{uuid.uuid4().hex}")
    later = [r | {"produced_units": 2, "recorded_at": dt.datetime(2024, 6, 1)} for r in first]
    batch_rows(spark, later).write.mode("append").parquet(source)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:   # a new checkpoint starts over
        run_current_state(spark, source, target, f"{scratch}/moved-ckpt-{uuid.uuid4().hex}", max_files_per_trigger=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    rows = current_state(spark, target).collect()
    assert len(rows) == 40 and {r.produced_units for r in rows} == {2}


def _folder_table(spark, rows, scratch, name):
    """A new data folder in which table `name` is a folder of files, not one file."""
    data = f"{scratch}/in-folders-{uuid.uuid4().hex}"
    rows.repartition(3).write.parquet(f"{data}/{name}.parquet")
    return data


def _versions(spark):
    t = dt.datetime(2024, 5, 1)
    rows = [{"batch_id": i, "machine_id": f"M{i % 3}", "defect_flag": i % 2, "recorded_at": t} for i in range(1, 21)]
    return batch_rows(spark, rows + [r | {"machine_id": "M9", "recorded_at": t + dt.timedelta(days=1)} for r in rows[:5]])


def test_batches_stream_from_a_table_of_several_files(spark, scratch):
    batches = _versions(spark)
    got = streams.incremental_batch_load(spark, _folder_table(spark, batches, scratch, "batches"))
    assert multiset(got.collect()) == multiset(current_batches(batches).collect())


def test_defects_by_machine_stream_from_a_table_of_several_files(spark, scratch):
    batches = _versions(spark)
    got = streams.stream_defects_by_machine(spark, _folder_table(spark, batches, scratch, "batches"))
    assert multiset(got.collect()) == multiset(reports.total_defects_by_machine(current_batches(batches)).collect())


def test_kpis_stream_from_a_table_of_several_files(spark, scratch):
    batches = _versions(spark)
    got = streams.stream_production_kpis(spark, _folder_table(spark, batches, scratch, "batches"))
    assert got.collect() == reports.production_kpis(current_batches(batches)).collect()


def test_questions_stream_from_a_table_of_several_files(spark, scratch):
    # Questions made up for the test.
    texts = ["Which machine has the most defects?", "average output by machine", "", None, "What is for lunch?"]
    questions = spark.createDataFrame([(i, dt.datetime(2024, 5, 1, i), t) for i, t in enumerate(texts)], QUESTION_SCHEMA)
    got = streams.stream_question_intents(spark, _folder_table(spark, questions, scratch, "questions"))
    assert multiset(got.collect()) == multiset(question_intents(questions).collect())


def test_requests_stream_from_a_table_of_several_files(spark, sf0001, scratch, monkeypatch):
    from batchlens.plans.modeling import load_or_fit, score_requests
    model = load_or_fit(spark, sf0001)
    requests = spark.createDataFrame([
        (i, dt.datetime(2024, 5, 1, i), 1500.0 + 10 * i, 3.5, quality, None, 60.0, "Night")
        for i, quality in enumerate([0.7, 0.9, None, 1.5])], REQUEST_SCHEMA)
    monkeypatch.setattr(streams, "load_or_fit", lambda *_: model)
    got = streams.stream_score_requests(spark, _folder_table(spark, requests, scratch, "scoring_requests"))
    assert multiset(got.collect()) == multiset(score_requests(model, requests).collect())
