"""Defect models: training rows, splits, class weights, forests and scoring.

Training rows are current batches whose five features and label are present
(non-null, not NaN). A row's side of the split comes from a keyed draw on
its batch_id, so it never depends on other rows, row order or partitioning.
Forests are MLlib pipelines (VectorAssembler + RandomForestClassifier); the
training set is hash-partitioned by batch_id into a number of partitions set
by the row count and the cluster's cores, and sorted within them, so
refitting the same rows on the same cluster gives the same trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.functions.draws import keyed_uniform
from batchlens.functions.numeric import is_present, round_half_up
from batchlens.schema import FEATURES, FORM_DEFAULTS, KEY, LABEL, QUALITY_BOUNDS
from batchlens.storage import ensure_checkpoint_dir

# Forest of the dashboard: 200 trees of depth at most 5, seed 42. Two
# features are tried per split, the floor of the square root of five.
DASHBOARD_FOREST = {"numTrees": 200, "maxDepth": 5, "seed": 42, "featureSubsetStrategy": "2"}
# Class-weighted forest: 100 trees; unlimited depth is not available in
# MLlib (at most 30), so depth is capped at 10.
BALANCED_FOREST = {"numTrees": 100, "maxDepth": 10, "seed": 42, "featureSubsetStrategy": "2"}

# Training settings that change speed and storage, not the fitted trees: larger
# node groups mean fewer passes. Cached node ids (checkpointed every 10 iterations)
# save walking down the trees, but keep three numbers per row and tree, several
# times what the rows take; shallow trees are walked instead.
TRAINING = {"checkpointInterval": 10, "maxMemoryInMB": 1024}
DEEPEST_WALKED = 5


def training_settings(params: dict) -> dict:
    """The forest's `params` with the training settings that suit its depth."""
    return TRAINING | {"cacheNodeIds": params["maxDepth"] > DEEPEST_WALKED} | params


TEST_SHARE = 0.2
SEED = 42


def training_rows(current: DataFrame, features: Sequence[str] = FEATURES,
                  label: str = LABEL) -> DataFrame:
    """Rows whose features and label are all present."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & is_present(f)
    return current.where(cond)


def feature_table(current: DataFrame, features: Sequence[str] = FEATURES,
                  label: str = LABEL, key: str = KEY) -> DataFrame:
    """batch_id, the features in model order, and the label, for training rows.
    The stored defect_rate reveals the label and is never selected."""
    return training_rows(current, features, label).select(key, *features, label)


def split_side(key: str = KEY, test_share: float = TEST_SHARE, seed: int = SEED):
    """'test' when the keyed draw u('split') is below the test share."""
    return F.when(keyed_uniform(key, "split", seed) < F.lit(test_share), F.lit("test")) \
        .otherwise(F.lit("train"))


def train_test_split(rows: DataFrame, key: str = KEY, test_share: float = TEST_SHARE,
                     seed: int = SEED) -> DataFrame:
    """`rows` plus `split`, 'train' or 'test', about `test_share` of them test."""
    return rows.withColumn("split", split_side(key, test_share, seed))


def exact_test_split(rows: DataFrame, key: str = KEY, test_share: float = TEST_SHARE,
                     seed: int = SEED, buckets: int = 1 << 16) -> DataFrame:
    """key and `split`, with exactly ceil(test_share * n) test rows: those with
    the smallest draw u('split'), ties by key.

    No global sort and no single-task window over the rows: rows are counted
    per bucket of the draw (its top bits), a running total over the bucket
    counts (at most `buckets` rows) finds the one bucket where the test side
    ends, and only that bucket's rows are ranked.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # Keys with their draw and bucket are stored once: the cut is found from
    # them and every side is read from them, without recomputing the rows.
    tagged = (rows.select(key)
              .withColumn("_u", keyed_uniform(key, "split", seed))
              .withColumn("_bucket", F.floor(F.col("_u") * F.lit(float(buckets))).cast("int"))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    need = F.ceil(F.lit(float(test_share)) * counts.agg(F.sum("_n")).scalar()).cast("bigint")
    running = counts.withColumn("_upto", F.sum("_n").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    edge_bucket = running.where(F.col("_upto") >= need).agg(F.min("_bucket")).scalar()
    before = running.where(F.col("_bucket") < edge_bucket).agg(
        F.coalesce(F.sum("_n"), F.lit(0))).scalar()
    inside = (tagged.where(F.col("_bucket") == edge_bucket)
              .withColumn("_rank", F.row_number().over(
                  Window.partitionBy("_bucket").orderBy("_u", key))))
    edge = inside.select(key, (F.col("_rank") <= need - before).alias("_test"))
    rest = (tagged.where(F.col("_bucket").isNull() | (F.col("_bucket") != edge_bucket)
                         | edge_bucket.isNull())
            .select(key, F.coalesce(F.col("_bucket") < edge_bucket, F.lit(False)).alias("_test")))
    return edge.unionByName(rest).select(
        key, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weight per class present: label, rows, weight = n / (k * n_c)."""
    ensure_checkpoint_dir(train.sparkSession)
    # One row per class, stored once for the three uses below.
    counts = (train.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .checkpoint(eager=True))
    n = counts.agg(F.sum("rows")).scalar()
    k = counts.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("weight", n.cast("double") / (k.cast("double") * F.col("rows").cast("double")))


def with_class_weights(train: DataFrame, label: str = LABEL, weight: str = "weight") -> DataFrame:
    """`train` plus the balanced weight of each row's class. The weight table
    has one row per class, so it is broadcast."""
    weights = class_weights(train, label).select(label, F.col("weight").alias(weight))
    return train.join(F.broadcast(weights), label)


def _require_two_classes(train: DataFrame, label: str) -> None:
    classes = train.select(label).distinct().limit(3).count()
    if classes < 2:
        raise ValueError("training rows hold fewer than two defect classes; "
                         "a defect forest needs both sound and defective batches")


# Training rows per partition beyond which more partitions are used. Every pass over
# a partition reads its bootstrap counts, one per row and tree.
ROWS_PER_TRAINING_PARTITION = 400_000


LEAST_TRAINING_PARTITIONS = 8


def training_partitions(rows: int) -> int:
    """Eight partitions, and more for large inputs (one per 400,000 rows).
    Bootstrap samples are drawn per partition, so the number depends on the
    rows alone: the same rows give the same forest on any cluster."""
    return max(LEAST_TRAINING_PARTITIONS, -(-rows // ROWS_PER_TRAINING_PARTITION))


# While trees are fitted, every row is kept with one bootstrap count per tree. Fitting
# fewer trees at a time keeps fewer counts. Below 20 trees the rows themselves take most.
COUNTS_PER_FIT = 50_000_000
LEAST_TREES_PER_FIT = 20


def tree_groups(rows: int, trees: int) -> int:
    """Into how many equal groups, fitted one after the other, a forest's trees are
    dealt: the fewest that keep at most 50 million counts at a time, or the most
    that leave 20 trees in each where none does."""
    groups = [n for n in range(1, trees + 1) if trees % n == 0 and (n == 1 or trees // n >= LEAST_TREES_PER_FIT)]
    return next((n for n in groups if rows * (trees // n) <= COUNTS_PER_FIT), groups[-1])


def _grouped_forests(params: dict, groups: int, label: str) -> list[RandomForestClassifier]:
    """The forest of `params` as `groups` forests of equal size. A lone one has
    MLlib's usual output columns, several have a probability column each."""
    forests = []
    for group in range(groups):
        # Partition numbers are added to the seed, so seeds of groups lie far apart.
        own = {"numTrees": params["numTrees"] // groups, "seed": params["seed"] + group * 1_000_003}
        if groups > 1:
            own |= {"probabilityCol": f"probability_{group}", "rawPredictionCol": "", "predictionCol": ""}
        forests.append(RandomForestClassifier(featuresCol="features", labelCol=label, **training_settings(params) | own))
    return forests


def _stable_layout(train: DataFrame, columns: Sequence[str], key: str, partitions: int) -> DataFrame:
    """Fixed partition count and row order, so bootstrap samples repeat. Only
    `columns` are moved and kept, with the key up to the sort."""
    return train.repartition(partitions, key).sortWithinPartitions(key).select(*columns)


def fit_forest(train: DataFrame, params: dict, features: Sequence[str] = FEATURES,
               label: str = LABEL, key: str = KEY, weight_col: str | None = None,
               partitions: int | None = None) -> PipelineModel:
    """Fit VectorAssembler + RandomForestClassifier on `train`, with one classifier
    per group of trees."""
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    _require_two_classes(train, label)
    rows = train.count()
    if partitions is None:
        partitions = training_partitions(rows)
    read = [*features, label] if weight_col is None else [*features, label, weight_col]
    data = _stable_layout(train, read, key, partitions).persist()
    try:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        forests = _grouped_forests(params, tree_groups(rows, params["numTrees"]), label)
        if weight_col is not None:
            for forest in forests:
                forest.setWeightCol(weight_col)
        model = Pipeline(stages=[assembler, *forests]).fit(data)
    finally:
        data.unpersist()
    return model


def fit_dashboard_forest(train: DataFrame, partitions: int | None = None) -> PipelineModel:
    """The dashboard's unweighted forest."""
    return fit_forest(train, DASHBOARD_FOREST, partitions=partitions)


def fit_balanced_forest(train: DataFrame, max_depth: int = 10, seed: int = SEED,
                        partitions: int | None = None) -> PipelineModel:
    """The class-weighted forest: rows weighted n / (k * n_c)."""
    params = dict(BALANCED_FOREST, maxDepth=max_depth, seed=seed)
    return fit_forest(with_class_weights(train), params, weight_col="weight", partitions=partitions)


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """`keep` columns plus prediction (1 exactly when the probability of
    class 1 is above 0.5) and defect_probability. A map; no shuffle."""
    scored = model.transform(df)
    forests = model.stages[1:]
    p1 = reduce(add, [vector_to_array(F.col(f.getProbabilityCol()))[1] for f in forests]) / len(forests)
    return scored.select(
        *keep,
        F.when(p1 > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("prediction"),
        p1.alias("defect_probability"),
    )


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) of the fitted forest, importances summing to 1."""
    assembler, *forests = model.stages
    values = sum(forest.featureImportances.toArray() for forest in forests) / len(forests)
    return list(zip(assembler.getInputCols(), values.tolist()))


def feature_importance_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """feature, importance; highest first, ties by feature."""
    rows = [(f, float(v)) for f, v in feature_importance(model)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.orderBy(F.col("importance").desc(), F.col("feature").asc())


def fill_form_defaults(requests: DataFrame, defaults: dict[str, float] = FORM_DEFAULTS,
                       bounds: tuple[float, float] = QUALITY_BOUNDS) -> DataFrame:
    """Each null or NaN feature takes its form default; `is_valid` tells
    whether the filled raw material quality lies within `bounds` (inclusive).
    No request is dropped."""
    filled = []
    for f in FEATURES:
        c = F.col(f)
        filled.append(F.when(is_present(c), c).otherwise(F.lit(float(defaults[f]))).alias(f))
    out = requests.select("request_id", *filled, "operator_shift")
    q = F.col("raw_material_quality")
    return out.withColumn("is_valid", (q >= F.lit(bounds[0])) & (q <= F.lit(bounds[1])))


def risk_verdict(scored: DataFrame) -> DataFrame:
    """risk 'High' when the prediction is 1, else 'Low'; probability_pct is
    100 times the defect probability at 2 dp, for both verdicts."""
    return scored.select(
        "*",
        F.when(F.col("prediction") == F.lit(1), F.lit("High"))
        .when(F.col("prediction").isNotNull(), F.lit("Low")).alias("risk"),
        round_half_up(F.col("defect_probability") * F.lit(100.0), 2).alias("probability_pct"),
    )


def feature_effects(model: PipelineModel, rows: DataFrame, key: str,
                    defaults: dict[str, float] = FORM_DEFAULTS) -> DataFrame:
    """How far each feature moves a row's defect probability from where it would
    be with that feature at its default: key, feature, value, defect_probability,
    default_probability and effect. The forest scores each row once as it is and
    once per feature; no shuffle."""
    own = rows.select(key, F.struct(*FEATURES).alias("own"))

    def with_probability(scored: DataFrame, changed: str | None) -> DataFrame:
        settings = [F.lit(float(defaults[f])).alias(f) if f == changed else F.col(f"own.{f}").alias(f) for f in FEATURES]
        return predict(model, scored.select("*", *settings), keep=scored.columns).drop("prediction").withColumnRenamed(
            "defect_probability", f"without_{changed}" if changed else "as_is")

    scored = own
    for changed in (None, *FEATURES):
        scored = with_probability(scored, changed)
    effects = scored.select(key, "as_is", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"own.{f}").alias("value"), F.col(f"without_{f}").alias("default_probability"))
        for f in FEATURES])))
    return effects.select(key, "feature", "value", F.col("as_is").alias("defect_probability"), "default_probability",
                          (F.col("as_is") - F.col("default_probability")).alias("effect"))
