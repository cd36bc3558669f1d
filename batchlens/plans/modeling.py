"""Model jobs: training rows, splits, forests, scoring and evaluation.

The dashboard forest is fitted on the training side of the split and saved
under the output root, one model per training data folder. Jobs that only
use the forest (accuracy, report, importances, scoring) load the saved model
and fit it only when none is saved yet, so a session fits it once and every
job scores with the same forest.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.draws import keyed_uniform as keyed_uniform_draw
from batchlens.functions.rules import risk_score
from batchlens.operators import metrics
from batchlens.operators import model as M
from batchlens.operators.calibration import calibrate, fit_calibration
from batchlens.operators.neighbours import nearest_rows
from batchlens.operators.synthesis import seeded_columns as seeded_columns_op
from batchlens.operators.synthesis import seeded_labels as draw_seeded_labels
from batchlens.operators.synthesis import synthetic_batches as synthetic_batches_op
from batchlens.operators.tuning import compare_depths
from batchlens.operators.versions import current_batches
from batchlens.plans.reference_sql import keyed_uniform, with_current
from batchlens.schema import FEATURES, FORM_DEFAULTS, LABEL
from batchlens.sources.files import read_csv, stored_at, write_csv
from batchlens.sources.tables import read_batches, read_scoring_requests
from batchlens.storage import fresh_location, stable_location, written

_RULE_COLUMNS = ["furnace_temperature_c", "pressure_bar", "raw_material_quality", "operator_shift"]


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_batches(read_batches(spark, data_dir), ["batch_id", *FEATURES, LABEL])
    return M.feature_table(current)


def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.train_test_split(_training_rows(spark, data_dir))


def _stored_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their side, written once to the checkpoint folder as a
    compressed table: fitting reads them many times and scoring the test side once
    more, and none of that recomputes the reduction of the feed or depends on an
    executor that may be lost."""
    return written(_split_rows(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, the five features in model order and the label, for training rows."""
    return _training_rows(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id and split ('train' or 'test'), about a fifth test."""
    return _split_rows(spark, data_dir).select("batch_id", "split")


def exact_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id and split with exactly ceil(0.2 n) test rows."""
    return M.exact_test_split(_training_rows(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """defect_flag, rows and balanced weight per class of the training side."""
    train = _split_rows(spark, data_dir).where(F.col("split") == "train")
    return M.class_weights(train).orderBy(LABEL)


def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id and the plant's rule score for every current batch."""
    current = current_batches(read_batches(spark, data_dir), ["batch_id", *_RULE_COLUMNS])
    return current.select("batch_id", risk_score())


def seeded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in labels drawn from the rule score of every current batch."""
    current = current_batches(read_batches(spark, data_dir), ["batch_id", *_RULE_COLUMNS])
    return draw_seeded_labels(current.select("batch_id", risk_score()))


def scoring_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests with form defaults filled and `is_valid`."""
    return M.fill_form_defaults(read_scoring_requests(spark, data_dir))


# --- the dashboard forest -------------------------------------------------

def dashboard_model_path(spark: SparkSession, data_dir: str) -> str:
    return stable_location(spark, "models/dashboard_forest", data_dir.rstrip("/"),
                           repr(sorted(M.DASHBOARD_FOREST.items())))


def balanced_model_path(spark: SparkSession, data_dir: str) -> str:
    return stable_location(spark, "models/balanced_forest", data_dir.rstrip("/"),
                           repr(sorted(M.BALANCED_FOREST.items())))


# Models this process has loaded or saved, by folder: a forest is reused by
# later jobs of the session instead of being read again.
_MODELS: dict[str, PipelineModel] = {}


def _save(model: PipelineModel, path: str) -> PipelineModel:
    """Save `model` as a new version under `path` and record it in the
    folder's registry (an append-only table of versions); earlier versions
    are kept."""
    spark = SparkSession.getActiveSession()
    saved_ns = time.time_ns()
    version = f"{path}/v-{saved_ns}-{uuid.uuid4().hex[:8]}"
    model.write().save(version)
    entry = spark.createDataFrame([(version, saved_ns)], "path string, saved_ns bigint")
    entry.coalesce(1).write.mode("append").parquet(f"{path}/registry")
    _MODELS[path] = model
    return model


def fit_and_save(spark: SparkSession, data_dir: str, path: str,
                 split: DataFrame | None = None) -> PipelineModel:
    split = split if split is not None else _stored_split(spark, data_dir)
    return _save(M.fit_dashboard_forest(split.where(F.col("split") == "train")), path)


def load_model(path: str) -> PipelineModel:
    """The newest saved version under `path` (read once per process)."""
    if path not in _MODELS:
        spark = SparkSession.getActiveSession()
        newest = (spark.read.parquet(f"{path}/registry")
                  .orderBy(F.col("saved_ns").desc(), F.col("path").desc()).first())
        if newest is None:
            raise FileNotFoundError(f"no saved model under {path}")
        _MODELS[path] = PipelineModel.load(newest["path"])
    return _MODELS[path]


def load_or_fit(spark: SparkSession, data_dir: str, path: str | None = None,
                refit: bool = False) -> PipelineModel:
    """The saved dashboard forest for `data_dir`; fitted and saved first when
    none is saved or `refit` is set."""
    path = path or dashboard_model_path(spark, data_dir)
    if not refit and (path in _MODELS or stored_at(spark, f"{path}/registry")):
        return load_model(path)
    return fit_and_save(spark, data_dir, path)


def _test_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_rows(spark, data_dir).where(F.col("split") == "test")


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the dashboard forest on the training side and score the test side;
    the fitted forest is saved for the jobs that use it."""
    split = _stored_split(spark, data_dir)
    model = fit_and_save(spark, data_dir, dashboard_model_path(spark, data_dir), split)
    return M.predict(model, split.where(F.col("split") == "test"), keep=["batch_id", LABEL])


def forest_fit_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted forest on the training side and score the test
    side; the fitted forest is saved for the balanced report."""
    split = _stored_split(spark, data_dir)
    model = _save(M.fit_balanced_forest(split.where(F.col("split") == "train")),
                  balanced_model_path(spark, data_dir))
    return M.predict(model, split.where(F.col("split") == "test"), keep=["batch_id", LABEL])


def balanced_model(spark: SparkSession, data_dir: str, refit: bool = False) -> PipelineModel:
    """The saved class-weighted forest for `data_dir`, fitted first if none is saved."""
    path = balanced_model_path(spark, data_dir)
    if not refit and (path in _MODELS or stored_at(spark, f"{path}/registry")):
        return load_model(path)
    split = _stored_split(spark, data_dir)
    return _save(M.fit_balanced_forest(split.where(F.col("split") == "train")), path)


def scored_test_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test side scored by the saved dashboard forest."""
    model = load_or_fit(spark, data_dir)
    return M.predict(model, _test_side(spark, data_dir), keep=["batch_id", LABEL])


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the dashboard forest, also as a percentage."""
    return metrics.model_accuracy(scored_test_side(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support and averages on the test side."""
    return metrics.classification_report(scored_test_side(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of the five features, highest first."""
    return M.feature_importance_table(spark, load_or_fit(spark, data_dir))


def model_reuse(spark: SparkSession, data_dir: str, refit: bool = False) -> DataFrame:
    """Score the test side with the saved forest, loaded instead of refitted."""
    path = dashboard_model_path(spark, data_dir)
    load_or_fit(spark, data_dir, path, refit=refit)
    # A later job: read the saved version back instead of the fitted object.
    _MODELS.pop(path, None)
    loaded = load_model(path)
    return M.predict(loaded, _test_side(spark, data_dir), keep=["batch_id", LABEL])


def train_defect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the dashboard forest on the training side, save it for scoring jobs
    and report side sizes and held-out accuracy."""
    split = _stored_split(spark, data_dir)
    model = fit_and_save(spark, data_dir, dashboard_model_path(spark, data_dir), split)
    sizes = split.agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("bigint").alias("test_rows"))
    acc = metrics.model_accuracy(M.predict(model, split.where(F.col("split") == "test"),
                                           keep=["batch_id", LABEL]))
    return _one_row(sizes, acc)


def _one_row(sizes: DataFrame, acc: DataFrame) -> DataFrame:
    """Put the single-row results side by side, keyed on a constant."""
    key = F.lit(1).alias("_k")
    return (sizes.select(key, "*").join(acc.select(key, "accuracy", "accuracy_pct"), "_k")
            .select("train_rows", "test_rows", "accuracy", "accuracy_pct"))


def balanced_defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the class-weighted forest on the test side."""
    model = balanced_model(spark, data_dir)
    scored = M.predict(model, _test_side(spark, data_dir), keep=["batch_id", LABEL])
    return metrics.classification_report(scored)


def predict_defect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class and defect probability of every valid scoring request."""
    model = load_or_fit(spark, data_dir)
    filled = M.fill_form_defaults(read_scoring_requests(spark, data_dir))
    return M.predict(model, filled.where("is_valid"), keep=["request_id"])


def risk_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """High or Low risk and the defect probability in percent, per valid request."""
    return M.risk_verdict(predict_defect(spark, data_dir)).select(
        "request_id", "risk", "probability_pct")


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each setting of a valid request raises or lowers its defect probability."""
    filled = M.fill_form_defaults(read_scoring_requests(spark, data_dir)).where("is_valid")
    return M.feature_effects(load_or_fit(spark, data_dir), filled, "request_id")


def calibrated_defect_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side batches with the class-balanced forest's defect probability and
    the same corrected for the inflation by its class weights. The forest is fitted
    on three quarters of the training side and the correction on the last."""
    split = _stored_split(spark, data_dir)
    for_correction = keyed_uniform_draw("batch_id", "correction", M.SEED) < 0.25
    train = split.where("split = 'train'")
    forest = M.fit_balanced_forest(train.where(~for_correction))
    correction = fit_calibration(M.predict(forest, train.where(for_correction), keep=[LABEL]))
    scored = M.predict(forest, split.where("split = 'test'"), keep=["batch_id", LABEL]).drop("prediction")
    return calibrate(correction, scored)


def forest_depth_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The depths that the dashboard forest may have, compared by cross-validation
    on the training side; test-side rows take no part."""
    return compare_depths(_split_rows(spark, data_dir).where("split = 'train'"))


def similar_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five batches with the most similar process conditions to every defective one."""
    return nearest_rows(_training_rows(spark, data_dir), "batch_id", FEATURES, F.col(LABEL) == 1, LABEL)


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Every request with is_valid, prediction, defect_probability, risk and
    probability_pct; invalid requests carry nulls. One pass, no join."""
    filled = M.fill_form_defaults(requests)
    scored = M.predict(model, filled, keep=["request_id", "is_valid"])
    valid = F.col("is_valid")
    nulled = scored.select(
        "request_id", "is_valid",
        F.when(valid, F.col("prediction")).alias("prediction"),
        F.when(valid, F.col("defect_probability")).alias("defect_probability"))
    return M.risk_verdict(nulled)


def predict_defect_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the saved dashboard forest, with a verdict."""
    model = load_or_fit(spark, data_dir)
    return score_requests(model, read_scoring_requests(spark, data_dir))


def score_current_batches(model: PipelineModel, current: DataFrame) -> DataFrame:
    """Every batch with defect_flag, prediction, defect_probability and risk;
    batches missing a feature get nulls."""
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    tagged = current.withColumn("_complete", complete)
    filled = tagged.select("batch_id", LABEL, "_complete", *[
        F.when(F.col("_complete"), F.col(f)).otherwise(F.lit(0.0)).alias(f) for f in FEATURES])
    scored = M.predict(model, filled, keep=["batch_id", LABEL, "_complete"])
    ok = F.col("_complete")
    out = scored.select(
        "batch_id", LABEL,
        F.when(ok, F.col("prediction")).alias("prediction"),
        F.when(ok, F.col("defect_probability")).alias("defect_probability"))
    return M.risk_verdict(out).drop("probability_pct")


def score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current batch with the saved forest and write the table."""
    model = load_or_fit(spark, data_dir)
    current = current_batches(read_batches(spark, data_dir), ["batch_id", *FEATURES, LABEL])
    location = fresh_location(spark, "score_batches")
    score_current_batches(model, current).write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def seeded_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible synthetic batch columns added to every batch id of the feed."""
    keys = read_batches(spark, data_dir).select("batch_id").distinct()
    return seeded_columns_op(keys)


def synthetic_batches(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """`n` synthetic batches, numbered from 1, or one for every batch id of the
    feed, with all 18 columns, the rule score and drawn labels, written as CSV
    and read back."""
    keys = (read_batches(spark, data_dir).select("batch_id").distinct() if n is None
            else spark.range(1, n + 1).toDF("batch_id"))
    table = synthetic_batches_op(keys)
    location = fresh_location(spark, "synthetic_batches")
    write_csv(table, location)
    return read_csv(spark, location, table.schema)


# Reference SQL (DuckDB) over the views `batches` and `scoring_requests`.
def _present(c: str) -> str:
    return f"{c} IS NOT NULL AND NOT isnan({c})"


_TRAINING_ROWS = with_current(
    "SELECT batch_id, furnace_temperature_c, pressure_bar, raw_material_quality, "
    "line_speed_mps, cooling_time_sec, defect_flag FROM current WHERE defect_flag IS NOT NULL AND "
    + " AND ".join(_present(c) for c in FEATURES))

FEATURE_TABLE_SQL = _TRAINING_ROWS

TRAIN_TEST_SPLIT_SQL = (
    f"SELECT batch_id, CASE WHEN {keyed_uniform('batch_id', 'split')} < 2e-1 "
    f"THEN 'test' ELSE 'train' END AS split FROM ({_TRAINING_ROWS})")

EXACT_TEST_SPLIT_SQL = (
    f"WITH r AS ({_TRAINING_ROWS}), "
    f"u AS (SELECT batch_id, {keyed_uniform('batch_id', 'split')} AS u FROM r), "
    "ranked AS (SELECT batch_id, row_number() OVER (ORDER BY u, batch_id) AS k, "
    "count(*) OVER () AS n FROM u) "
    "SELECT batch_id, CASE WHEN k <= ceil(2e-1 * n) THEN 'test' ELSE 'train' END AS split FROM ranked")

BALANCED_CLASS_WEIGHTS_SQL = (
    f"WITH t AS (SELECT * FROM ({_TRAINING_ROWS}) WHERE {keyed_uniform('batch_id', 'split')} >= 2e-1), "
    "c AS (SELECT defect_flag, CAST(count(*) AS BIGINT) AS rows FROM t GROUP BY defect_flag) "
    "SELECT defect_flag, rows, CAST((SELECT sum(rows) FROM c) AS DOUBLE) / "
    "(CAST((SELECT count(*) FROM c) AS DOUBLE) * CAST(rows AS DOUBLE)) AS weight FROM c "
    "ORDER BY defect_flag")

_RISK_TENTHS = (
    "(CASE WHEN furnace_temperature_c IS NOT NULL AND NOT isnan(furnace_temperature_c) "
    "AND furnace_temperature_c > 1550 THEN 3 ELSE 0 END"
    " + CASE WHEN pressure_bar IS NOT NULL AND NOT isnan(pressure_bar) AND pressure_bar > 4 "
    "THEN 2 ELSE 0 END"
    " + CASE WHEN raw_material_quality IS NOT NULL AND NOT isnan(raw_material_quality) "
    "AND raw_material_quality < 8e-1 THEN 2 ELSE 0 END"
    " + CASE WHEN operator_shift = 'Night' THEN 1 ELSE 0 END)")

RULE_RISK_SCORE_SQL = with_current(
    f"SELECT batch_id, CAST({_RISK_TENTHS} AS DOUBLE) / 1e1 AS risk_score FROM current")

SEEDED_LABELS_SQL = (
    f"WITH s AS ({RULE_RISK_SCORE_SQL}), "
    f"f AS (SELECT batch_id, risk_score, CAST(CASE WHEN {keyed_uniform('batch_id', 'defect_flag')} "
    "< risk_score THEN 1 ELSE 0 END AS BIGINT) AS defect_flag FROM s) "
    "SELECT batch_id, risk_score, defect_flag, CAST(defect_flag AS DOUBLE) * "
    f"(floor((1e-2 + 9e-2 * {keyed_uniform('batch_id', 'defect_rate')}) * 1e3 + 5e-1) / 1e3) "
    "AS defect_rate FROM f")


def _filled(c: str, default: float) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {default!r}e0 ELSE {c} END"


SCORING_INPUTS_SQL = (
    "WITH f AS (SELECT request_id, "
    + ", ".join(f"{_filled(c, FORM_DEFAULTS[c])} AS {c}" for c in FEATURES)
    + ", operator_shift FROM scoring_requests) "
    "SELECT *, raw_material_quality >= 0e0 AND raw_material_quality <= 1e0 AS is_valid FROM f")
