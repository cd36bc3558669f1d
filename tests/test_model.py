"""Splits, class weights, metrics, scoring inputs and the two forests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from batchlens.functions.rules import risk_score
from batchlens.operators import model as M
from batchlens.plans import modeling
from batchlens.schema import FEATURES
from helpers import duck, multiset


@pytest.mark.parametrize("name", [
    "FEATURE_TABLE", "TRAIN_TEST_SPLIT", "EXACT_TEST_SPLIT", "BALANCED_CLASS_WEIGHTS",
    "RULE_RISK_SCORE", "SEEDED_LABELS", "SCORING_INPUTS",
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = getattr(modeling, name.lower())(spark, data_dir)
    con = duck(data_dir)
    want = con.execute(getattr(modeling, f"{name}_SQL")).fetchall()
    assert got.columns == [d[0] for d in con.description]
    assert multiset(got.collect()) == multiset(want)


def test_split_ignores_partitioning(spark):
    rows = spark.range(1, 5001).withColumnRenamed("id", "batch_id")
    a = M.train_test_split(rows).collect()
    b = M.train_test_split(rows.repartition(17)).collect()
    assert multiset(a) == multiset(b)
    test = sum(1 for r in a if r.split == "test")
    assert 0.18 * 5000 < test < 0.22 * 5000


def test_exact_split_size(spark):
    for n in [1, 7, 1000, 4321]:
        rows = spark.range(1, n + 1).withColumnRenamed("id", "batch_id")
        sides = M.exact_test_split(rows.repartition(5), buckets=64).collect()
        assert len(sides) == n
        assert sum(1 for r in sides if r.split == "test") == math.ceil(0.2 * n)
    rows = spark.range(1, 1001).withColumnRenamed("id", "batch_id")
    assert sum(1 for r in M.exact_test_split(rows).collect() if r.split == "test") == 200


def test_class_weights_hand_case(spark):
    train = spark.createDataFrame([(i, 0 if i < 6 else 1) for i in range(10)], "batch_id bigint, defect_flag bigint")
    got = {r.defect_flag: (r.rows, r.weight) for r in M.class_weights(train).collect()}
    assert got[0][0] == 6 and got[0][1] == pytest.approx(0.8333333333)
    assert got[1] == (4, 1.25)


def _scored(spark, pairs):
    return spark.createDataFrame([(i, y, p) for i, (y, p) in enumerate(pairs)],
                                 "batch_id bigint, defect_flag bigint, prediction bigint")


REQUEST_COLUMNS = "request_id bigint, furnace_temperature_c double, pressure_bar double, " \
    "raw_material_quality double, line_speed_mps double, cooling_time_sec double, operator_shift string"


def test_form_defaults_and_bounds(spark):
    # Scoring requests made up for the test.
    rows = [
        (1, 1500.0, 3.0, 0.85, 5.0, 60.0, "Day"),
        (2, None, None, None, None, None, "Night"),
        (3, float("nan"), 4.0, 0.8, 5.0, 60.0, "Day"),
        (4, 15000.0, 3.0, 1.0, 5.0, 60.0, "Day"),
        (5, 1500.0, 3.0, 1.01, 5.0, 60.0, "Day"),
        (6, 1500.0, 3.0, -0.01, 5.0, 60.0, "Day"),
    ]
    got = {r.request_id: r for r in M.fill_form_defaults(spark.createDataFrame(rows, REQUEST_COLUMNS)).collect()}
    assert tuple(got[2])[1:6] == (1500.0, 3.0, 0.85, 5.0, 60.0)
    assert got[3].furnace_temperature_c == 1500.0 and got[4].furnace_temperature_c == 15000.0
    assert [got[i].is_valid for i in range(1, 7)] == [True, True, True, True, False, False]


def test_rule_score_boundaries(spark):
    # Made-up requests on and around each rule threshold.
    rows = [
        (1, 1500.0, 3.0, 0.85, 5.0, 60.0, "Day"),
        (2, 1550.0, 4.0, 0.80, 5.0, 60.0, "Night"),
        (3, 1550.01, 4.01, 0.79, 5.0, 60.0, "Day"),
        (4, 1600.0, 4.8, 0.72, 5.0, 60.0, "Night"),
        (5, float("nan"), float("nan"), None, 5.0, 60.0, "night"),
    ]
    df = spark.createDataFrame(rows, REQUEST_COLUMNS)
    got = {r.request_id: r.risk_score for r in df.select("request_id", risk_score()).collect()}
    assert got == {1: 0.0, 2: 0.1, 3: 0.7, 4: 0.8, 5: 0.0}


def test_verdict(spark):
    scored = spark.createDataFrame([(1, 1, 0.61234), (2, 0, 0.5), (3, None, None)],
                                   "request_id bigint, prediction bigint, defect_probability double")
    got = {r.request_id: (r.risk, r.probability_pct) for r in M.risk_verdict(scored).collect()}
    assert got == {1: ("High", 61.23), 2: ("Low", 50.0), 3: (None, None)}


def test_one_class_training_is_rejected(spark):
    train = spark.createDataFrame([(i, 1500.0, 3.0, 0.85, 5.0, 60.0, 0) for i in range(20)],
                                  "batch_id bigint, " + ", ".join(f"{f} double" for f in FEATURES)
                                  + ", defect_flag bigint")
    with pytest.raises(ValueError):
        M.fit_dashboard_forest(train)


def _mean_prob(scored, past: bool):
    t, p, q = F.col("furnace_temperature_c"), F.col("pressure_bar"), F.col("raw_material_quality")
    cond = (t > 1550) & (p > 4) & (q < 0.8) if past else (t <= 1550) & (p <= 4) & (q >= 0.8)
    return scored.where(cond).agg(F.avg("defect_probability")).first()[0]


@pytest.fixture(scope="module")
def dashboard_forest(spark, sf001):
    rows = M.train_test_split(modeling.feature_table(spark, sf001))
    model = M.fit_dashboard_forest(rows.where("split = 'train'"))
    test = rows.where("split = 'test'")
    return model, test


def test_importances(spark, dashboard_forest):
    model, _ = dashboard_forest
    rows = M.feature_importance_table(spark, model).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    top3 = [r.feature for r in rows[:3]]
    assert set(top3) == {"furnace_temperature_c", "pressure_bar", "raw_material_quality"}
    assert sum(r.importance for r in rows[:3]) > 0.85


def test_refit_and_reload_give_same_probabilities(spark, dashboard_forest, sf001, scratch):
    model, test = dashboard_forest
    rows = M.train_test_split(modeling.feature_table(spark, sf001))
    again = M.fit_dashboard_forest(rows.where("split = 'train'").repartition(3))
    path = f"{scratch}/models/forest"
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel
    loaded = PipelineModel.load(path)
    a = {r.batch_id: r.defect_probability for r in M.predict(model, test, keep=["batch_id"]).collect()}
    b = {r.batch_id: r.defect_probability for r in M.predict(again, test, keep=["batch_id"]).collect()}
    c = {r.batch_id: r.defect_probability for r in M.predict(loaded, test, keep=["batch_id"]).collect()}
    assert a == b == c


def test_request_scoring_laws(spark, sf001):
    out = modeling.predict_defect_risk(spark, sf001).cache()
    assert out.count() == spark.read.parquet(f"{sf001}/scoring_requests.parquet").count()
    invalid = out.where("NOT is_valid")
    assert invalid.where("prediction IS NOT NULL OR risk IS NOT NULL").count() == 0
    assert out.where("is_valid AND ((risk = 'High') != (probability_pct > 50))").count() == 0
    model = modeling.load_or_fit(spark, sf001)
    default = spark.createDataFrame([(1, 1500.0, 3.0, 0.85, 5.0, 60.0, "Day"),
                                     (2, 1500.0, 3.0, 0.85, 5.0, 60.0, "Night")], REQUEST_COLUMNS)
    rows = modeling.score_requests(model, default).collect()
    assert rows[0].defect_probability < 0.5
    assert rows[0].defect_probability == rows[1].defect_probability


def test_shallow_forests_cache_no_node_ids():
    assert not M.training_settings(M.DASHBOARD_FOREST)["cacheNodeIds"]
    assert M.training_settings(M.BALANCED_FOREST)["cacheNodeIds"]


def test_training_partitions_stay_small():
    assert M.training_partitions(1_000) == M.training_partitions(3_200_000) == 8
    for rows in (5_000_000, 100_000_000):
        assert rows / M.training_partitions(rows) <= 400_000


def test_many_rows_are_fitted_with_few_trees_at_a_time():
    assert M.tree_groups(187_000, 200) == 1
    assert M.tree_groups(1_870_000, 200) == 8
    assert M.tree_groups(18_700_000, 200) == M.tree_groups(10**9, 200) == 10
    assert M.tree_groups(10**9, 100) == 5
    assert M.tree_groups(10**9, 7) == 1


def test_fit_keeps_only_the_columns_that_it_reads(spark, sf001, monkeypatch):
    kept, fit = [], M.Pipeline.fit
    monkeypatch.setattr(M.Pipeline, "fit", lambda self, data: kept.append(data.columns) or fit(self, data))
    M.fit_forest(M.train_test_split(modeling.feature_table(spark, sf001)), M.DASHBOARD_FOREST | {"numTrees": 2})
    assert kept == [[*FEATURES, "defect_flag"]]
