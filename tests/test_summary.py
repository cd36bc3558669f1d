"""Numeric profile: interpolated quartiles, NaN handling, approximate mode."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from helpers import duck
from batchlens.operators.summary import numeric_summary
from batchlens.plans import dashboard
from batchlens.schema import NUMERIC_COLUMNS


def _one(spark, values, exact=True):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    (row,) = numeric_summary(df, ["x"], exact=exact).collect()
    return row


def test_quartiles_interpolate(spark):
    row = _one(spark, [4.0, 1.0, 3.0, 2.0])
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 3.25)
    assert (row["count"], row.min, row.max, row.mean) == (4, 1.0, 4.0, 2.5)


def test_nan_skipped_single_value_has_no_sd(spark):
    row = _one(spark, [1.0, float("nan"), None])
    assert row["count"] == 1 and row.mean == 1.0 and row.std is None
    assert (row.p25, row.p50, row.p75) == (1.0, 1.0, 1.0)


def test_column_without_values(spark):
    row = _one(spark, [None, float("nan")])
    assert row["count"] == 0 and all(getattr(row, c) is None
                                  for c in ["mean", "std", "min", "p25", "p50", "p75", "max"])


def test_repeated_values_and_many_partitions(spark):
    values = [float(v) for v in [5] * 50 + list(range(100)) + [7] * 30]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    (row,) = numeric_summary(df, ["x"]).collect()
    s = sorted(values)

    def q(p):
        pos = (len(s) - 1) * p
        lo = math.floor(pos)
        hi = math.ceil(pos)
        return s[lo] + (s[hi] - s[lo]) * (pos - lo)
    assert (row.p25, row.p50, row.p75) == (q(0.25), q(0.5), q(0.75))


QUARTILE_SQL = """
WITH current AS (SELECT * FROM batches QUALIFY row_number() OVER
  (PARTITION BY batch_id ORDER BY recorded_at DESC) = 1),
v AS (UNPIVOT (SELECT {cols} FROM current) ON {names} INTO NAME column_name VALUE value)
SELECT column_name, count(value), avg(value), stddev_samp(value), min(value),
  quantile_cont(value, 0.25), quantile_cont(value, 0.5), quantile_cont(value, 0.75), max(value)
FROM v WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY column_name
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_COLUMNS)
    sql = QUARTILE_SQL.format(cols=cols, names=", ".join(NUMERIC_COLUMNS))
    want = {r[0]: r[1:] for r in duck(data_dir).execute(sql).fetchall()}
    got = dashboard.numeric_summary(spark, data_dir).collect()
    assert [r.column_name for r in got] == NUMERIC_COLUMNS
    for r in got:
        w = want[r.column_name]
        assert r["count"] == w[0]
        for a, b in zip([r.mean, r.std, r["min"], r.p25, r.p50, r.p75, r["max"]], w[1:]):
            assert a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_approximate_quartiles_stay_within_rank_bound(spark, sf001):
    approx = {r.column_name: r for r in dashboard.numeric_summary_approx(spark, sf001).collect()}
    batches = spark.read.parquet(f"{sf001}/batches.parquet")
    from batchlens.operators.versions import current_batches
    cur = current_batches(batches, ["batch_id", "furnace_temperature_c", "produced_units"])
    for col in ["batch_id", "furnace_temperature_c", "produced_units"]:
        values = sorted(r[0] for r in cur.select(F.col(col).cast("double")).collect()
                        if r[0] is not None and not math.isnan(r[0]))
        n = len(values)
        for q, got in [(0.25, approx[col].p25), (0.5, approx[col].p50), (0.75, approx[col].p75)]:
            exact_rank = (n - 1) * q
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, f"{col} p{q} is not a value of the column"
            assert min(abs(i - exact_rank) for i in ranks) <= 0.01 * n


def test_profile_by_machine(spark, sf001):
    got = dashboard.numeric_profile_by_machine(spark, sf001).collect()
    sql = """
    WITH current AS (SELECT * FROM batches QUALIFY row_number() OVER
      (PARTITION BY batch_id ORDER BY recorded_at DESC) = 1)
    SELECT machine_id, count(p), avg(p), min(p), max(p), list(p ORDER BY p)
    FROM (SELECT machine_id, CASE WHEN isnan(pressure_bar) THEN NULL ELSE pressure_bar END AS p
          FROM current) WHERE p IS NOT NULL GROUP BY machine_id"""
    want = {r[0]: r[1:] for r in duck(sf001).execute(sql).fetchall()}
    rows = [r for r in got if r.column_name == "pressure_bar"]
    assert {r.machine_id for r in rows} == set(want)
    for r in rows:
        n, mean, lo, hi, values = want[r.machine_id]
        assert (r["count"], r["min"], r["max"]) == (n, lo, hi)
        assert r.mean == pytest.approx(mean, rel=1e-9)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - (n - 1) * q) for i in ranks) <= max(1, 0.01 * n)


def test_exact_quartiles_without_exchange_reuse(spark, sf001):
    from batchlens.plans.dashboard import numeric_summary
    with_reuse = sorted(map(str, numeric_summary(spark, sf001).collect()))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert sorted(map(str, numeric_summary(spark, sf001).collect())) == with_reuse
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
