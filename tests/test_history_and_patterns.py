"""Restated figures, backtests, patterns, shift points, suggestions, neighbours
and calibration, each against a plain version. Rows built here are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import uuid

import numpy as np
import pytest

from batchlens.operators import  patterns, suggestions
from batchlens.operators import model as M
from batchlens.operators.versions import with_validity
from batchlens.plans import history, modeling
from batchlens.schema import FEATURES
from helpers import batch_rows, duck, multiset

CURRENT = "SELECT * FROM batches QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY recorded_at DESC) = 1"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_figures_match_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    got = history.restated_figures(spark, data)
    want = duck(data).execute(history.RESTATED_FIGURES_SQL)
    assert got.columns == [c[0] for c in want.description]
    assert multiset(got.collect()) == multiset(want.fetchall())


def test_later_corrections_never_reach_earlier_training_rows(spark):
    day = dt.datetime(2024, 3, 31, 23)
    feed = batch_rows(spark, [
        {"batch_id": 1, "production_date": dt.date(2024, 3, 1), "defect_flag": 0, "recorded_at": day},
        {"batch_id": 1, "production_date": dt.date(2024, 3, 1), "defect_flag": 0, "recorded_at": day},
        {"batch_id": 1, "production_date": dt.date(2024, 3, 1), "defect_flag": 1, "recorded_at": dt.datetime(2024, 4, 1)},
        {"batch_id": 2, "production_date": dt.date(2024, 3, 2), "recorded_at": dt.datetime(2024, 4, 2)},
        {"batch_id": 3, "production_date": dt.date(2024, 4, 1), "recorded_at": day},
        {"batch_id": 4, "production_date": dt.date(2024, 3, 3), "pressure_bar": float("nan"), "recorded_at": day}])
    versions = with_validity(feed)
    before = lambda month: {(r.batch_id, r.defect_flag) for r in history.training_rows_before(versions, dt.date(2024, month, 1)).collect()}
    assert (before(3), before(4), before(5)) == (set(), {(1, 0)}, {(1, 1), (2, 0), (3, 0)})


def test_backtest_has_a_row_per_quarter_with_earlier_batches(spark, sf0001):
    present = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES)
    rows = history.model_backtest(spark, sf0001).collect()
    assert [r.quarter_start.month for r in rows] == [4, 7, 10]
    for r in rows:
        known = f"SELECT * FROM batches WHERE recorded_at < '{r.quarter_start}' QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY recorded_at DESC) = 1"
        train = duck(sf0001).execute(f"SELECT count(*) FROM ({known}) WHERE production_date < '{r.quarter_start}' AND defect_flag IS NOT NULL AND {present}")
        test = duck(sf0001).execute(f"SELECT count(*), sum(defect_flag) FROM ({CURRENT}) WHERE date_trunc('quarter', production_date) = '{r.quarter_start}' "
                                    f"AND defect_flag IS NOT NULL AND {present}")
        assert (r.train_rows, (r.test_rows, r.defects)) == (train.fetchone()[0], test.fetchone())
        assert 0.5 < r.accuracy < 1 and 0.55 < r.auc < 1


def test_patterns_of_few_or_no_batches(spark):
    assert patterns.defect_patterns(batch_rows(spark, [{"batch_id": 1}]).limit(0)).count() == 0
    got = patterns.defect_patterns(batch_rows(spark, [{"batch_id": 1, "machine_id": None, "pressure_bar": float("nan")}])).collect()
    assert len(got) == 7 + 21 + 35 and {r.lift for r in got} == {None}


def test_small_lasting_rise_is_found(spark):
    # 20 batches a day; one in ten is defective, from day 60 on one in five. Machine M2 never has one.
    rows = [{"machine_id": m, "production_date": dt.date(2024, 1, 1) + dt.timedelta(d), "defect_flag": int(m == "M1" and i < (2 if d < 60 else 4))}
            for m in ("M1", "M2") for d in range(90) for i in range(20)]
    from batchlens.operators.shifts import defect_shift_points
    got = defect_shift_points(batch_rows(spark, [r | {"batch_id": i} for i, r in enumerate(rows)])).orderBy("detected_on").collect()
    assert {r.machine_id for r in got} == {"M1"} and got[0].started_on == dt.date(2024, 3, 1)
    assert all(a.detected_on < b.started_on for a, b in zip(got, got[1:]))


def edits_by_table(phrase, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(phrase, 1):
        above, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (p != t)))
    return min(row)


def test_fewest_edits_match_the_whole_table():
    rng = random.Random(3)
    for _ in range(2000):
        phrase = "".join(rng.choices("abc é", k=rng.randint(1, 12)))
        text = "".join(rng.choices("abc é", k=rng.randint(0, 30)))
        edits = suggestions.fewest_edits(phrase, text)
        assert edits == edits_by_table(phrase, text)
        if edits <= len(phrase) // 5:   # such a text holds a piece of the phrase
            assert any(p in text for p in suggestions.pieces(phrase))


def test_effect_of_a_default_is_zero(spark, sf0001):
    got = modeling.risk_drivers(spark, sf0001).collect()
    valid = M.fill_form_defaults(spark.read.parquet(f"{sf0001}/scoring_requests.parquet")).where("is_valid").count()
    assert len(got) == 5 * valid and {r.feature for r in got} == set(FEATURES)
    assert all(r.effect == 0 for r in got if r.value == M.FORM_DEFAULTS[r.feature])
    alone = {r.request_id: r.defect_probability for r in modeling.predict_defect(spark, sf0001).collect()}
    assert all(r.defect_probability == alone[r.request_id] for r in got)
