"""Jobs that look back at what was known when: figures as first reported, and
forecasts as they would have been made."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import metrics
from batchlens.operators import model as M
from batchlens.operators.versions import valid_before, with_validity
from batchlens.schema import FEATURES, LABEL
from batchlens.sources.tables import read_batches
from batchlens.storage import written


def restated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's batches, defects and units per plant as known at the month's
    close and as known now, and the batches that were first heard of later."""
    versions = with_validity(read_batches(spark, data_dir).select(
        "batch_id", "production_date", "plant_id", "defect_flag", "produced_units", "recorded_at"))
    month = F.trunc("production_date", "month")
    close = F.add_months(month, 1).cast("timestamp_ntz")
    # A version counts for its own month: at the close if it was the latest by then.
    sides = {"closed": valid_before(close), "current": F.col("valid_until").isNull()}
    counts = [F.count_if(side).alias(f"{name}_batches") for name, side in sides.items()]
    sums = [F.coalesce(F.sum(F.when(side, F.col(column))), F.lit(0)).alias(f"{name}_{figure}")
            for figure, column in (("defects", "defect_flag"), ("units", "produced_units")) for name, side in sides.items()]
    late = F.count_if(sides["current"] & (F.col("first_recorded") >= close)).alias("late_batches")
    return versions.filter(sides["closed"] | sides["current"]).groupBy(month.alias("month"), "plant_id").agg(
        *counts, *sums, late)


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the dashboard forest, fitted on what was recorded before each
    quarter began, predicts that quarter's defects. A correction that was recorded
    later never reaches the training rows."""
    versions = written(with_validity(read_batches(spark, data_dir).select(
        "batch_id", "production_date", *FEATURES, LABEL, "recorded_at")).drop("first_recorded"))
    current = M.training_rows(versions.filter("valid_until is null"))
    quarter = F.trunc("production_date", "quarter")
    rows = []
    for start in sorted(r[0] for r in current.select(quarter).distinct().collect()):
        train = training_rows_before(versions, start)
        classes = train.groupBy(LABEL).count().collect()
        if len(classes) < 2:
            continue
        forest = M.fit_dashboard_forest(train)
        scored = written(M.predict(forest, current.filter(quarter == F.lit(start)), keep=[LABEL]))
        quality = metrics.ranking_quality(scored).first()
        rows.append((start, sum(c["count"] for c in classes), quality["rows"], quality["positives"],
                     metrics.model_accuracy(scored).first()["accuracy"], quality["auc"]))
    return spark.createDataFrame(
        rows, "quarter_start date, train_rows long, test_rows long, defects long, accuracy double, auc double")


def training_rows_before(versions: DataFrame, day: dt.date) -> DataFrame:
    """Training rows of batches made before `day`, as they were known when it began."""
    known = valid_before(F.lit(day).cast("timestamp_ntz")) & (F.col("production_date") < F.lit(day))
    return M.training_rows(versions.filter(known))


# Reference SQL (DuckDB) of restated_figures over the view `batches`.
RESTATED_FIGURES_SQL = """
WITH versions AS (SELECT DISTINCT batch_id, production_date, plant_id, defect_flag, produced_units, recorded_at FROM batches),
months AS (SELECT DISTINCT date_trunc('month', production_date)::DATE AS month FROM versions),
closed AS (SELECT month, v.* FROM months JOIN versions v ON v.recorded_at < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, batch_id ORDER BY recorded_at DESC) = 1),
current AS (SELECT *, min(recorded_at) OVER (PARTITION BY batch_id) AS first_recorded FROM versions
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY recorded_at DESC) = 1),
sides AS (
  SELECT month, plant_id, 1 AS c, 0 AS n, defect_flag, produced_units, 0 AS late FROM closed
  WHERE date_trunc('month', production_date) = month
  UNION ALL SELECT date_trunc('month', production_date)::DATE, plant_id, 0, 1, defect_flag, produced_units,
    (first_recorded >= date_trunc('month', production_date) + INTERVAL 1 MONTH)::INT FROM current)
SELECT month, plant_id, sum(c)::BIGINT AS closed_batches, sum(n)::BIGINT AS current_batches,
  coalesce(sum(c * defect_flag), 0)::BIGINT AS closed_defects, coalesce(sum(n * defect_flag), 0)::BIGINT AS current_defects,
  coalesce(sum(c * produced_units), 0)::BIGINT AS closed_units, coalesce(sum(n * produced_units), 0)::BIGINT AS current_units,
  sum(late)::BIGINT AS late_batches
FROM sides GROUP BY month, plant_id"""
