"""Creature statistics: profiling, encoding, splits and a legendary classifier.

``creatures`` may hold exact repeats (same ``creature_id``, same values);
queries about creatures as entities drop them first, row-level queries keep
them. The legendary label is 1.0 only for the exact text ``True``. Type
indicators use the fixed type list of ``creature_types`` in ``type_id``
order. ``*_SQL`` constants state the queries that have one fixed answer in
plain SQL for DuckDB.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import binary_label, row_sum
from quarry.operators import blocks as blk
from quarry.operators import encoding, logistic, profile, splits
from quarry.operators.logistic import LogisticModel, ModelSpec
from quarry.operators.scaling import fit_scaler
from quarry.session import fresh_output_dir, materialize
from quarry.sources.files import write_predictions
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

STATS = ["total", "hp", "attack", "defense", "sp_atk", "sp_def", "speed", "generation"]
BATTLE_STATS = ["hp", "attack", "defense", "sp_atk", "sp_def", "speed"]
DESCRIBED = ["creature_id", *STATS]
SEED = 42
FOLDS = 5


def _creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "creatures")


def _unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatures with exact repeats removed (rows equal in creature_id are copies)."""
    return _creatures(spark, data_dir).dropDuplicates(["creature_id"])


def type_list(spark: SparkSession, data_dir: str) -> list[str]:
    """The creature type names in type_id order (a small fixed table)."""
    return encoding.vocabulary_list(read_table(spark, data_dir, "creature_types"), "type_name", "type_id")


# Row-level queries ---------------------------------------------------------


def legendary_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose legendary flag is exactly 'True'."""
    df = _creatures(spark, data_dir)
    return df.where(F.col("legendary") == "True").select("creature_id", "name", "total")


LEGENDARY_CREATURES_SQL = "SELECT creature_id, name, total FROM creatures WHERE legendary = 'True'"


def creature_stat_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the six battle stats per row, a missing stat counting 0."""
    df = _creatures(spark, data_dir)
    return df.select("creature_id", row_sum(BATTLE_STATS).cast("long").alias("stat_sum"))


CREATURE_STAT_SUM_SQL = "SELECT creature_id, CAST(" + " + ".join(
    f"coalesce({c}, 0)" for c in BATTLE_STATS
) + " AS BIGINT) AS stat_sum FROM creatures"


def legendary_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0/1 legendary label of every row."""
    df = _creatures(spark, data_dir)
    return df.select("creature_id", binary_label("legendary").alias("label"))


LEGENDARY_FLAG_SQL = """
SELECT creature_id, CASE WHEN legendary = 'True' THEN 1.0 ELSE 0.0 END::DOUBLE AS label FROM creatures
"""


def legendary_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and share of legendary rows."""
    df = _creatures(spark, data_dir)
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(binary_label("legendary")).alias("share"))


LEGENDARY_SHARE_SQL = """
SELECT count(*) AS n, avg(CASE WHEN legendary = 'True' THEN 1.0 ELSE 0.0 END)::DOUBLE AS share FROM creatures
"""


# Profiles ------------------------------------------------------------------


def describe_creature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the numeric columns."""
    return profile.describe(_creatures(spark, data_dir), DESCRIBED)


DESCRIBE_CREATURE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, "
    f"min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, "
    f"quantile_cont(x, 0.75) AS q75, max(x) AS max FROM (SELECT CAST({c} AS DOUBLE) AS x FROM creatures)"
    for c in DESCRIBED
)

CREATURE_COLUMNS = [
    "creature_id", "name", "type_1", "type_2", "total", "hp", "attack", "defense",
    "sp_atk", "sp_def", "speed", "generation", "legendary",
]


def creature_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and missing value counts of every creature column."""
    return profile.profile_counts(_creatures(spark, data_dir))


CREATURE_PROFILE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_missing FROM creatures"
    for c in CREATURE_COLUMNS
)


# Categories ----------------------------------------------------------------


def creature_type_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct types found in either type column, missing values excluded."""
    return encoding.category_union(_creatures(spark, data_dir), ["type_1", "type_2"], "type_name")


CREATURE_TYPE_UNION_SQL = """
SELECT DISTINCT t AS type_name FROM (SELECT type_1 AS t FROM creatures UNION ALL SELECT type_2 FROM creatures)
WHERE t IS NOT NULL AND t <> ''
"""


def creature_type_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary types numbered 0..k-1 in code-point order."""
    return encoding.label_codes(_creatures(spark, data_dir), "type_1", "type_name", "type_index")


CREATURE_TYPE_LABEL_ENCODE_SQL = """
SELECT type_name, CAST(row_number() OVER (ORDER BY type_name) - 1 AS INTEGER) AS type_index
FROM (SELECT DISTINCT type_1 AS type_name FROM creatures WHERE type_1 IS NOT NULL AND type_1 <> '')
"""


def creature_type_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form one-hot flags of the primary type over the listed types."""
    vocab = type_list(spark, data_dir)
    return encoding.one_hot_long(_unique(spark, data_dir), "creature_id", "type_1", vocab, "type_name")


CREATURE_TYPE_ONE_HOT_SQL = """
SELECT creature_id, type_name, CASE WHEN type_1 = type_name THEN 1 ELSE 0 END AS flag
FROM (SELECT creature_id, type_1, unnest((SELECT list(type_name) FROM creature_types)) AS type_name
      FROM (SELECT DISTINCT creature_id, type_1 FROM creatures))
"""


def creature_type_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form any/sum indicators of both type columns over the listed types."""
    vocab = type_list(spark, data_dir)
    return encoding.multi_hot_long(
        _unique(spark, data_dir), "creature_id", ["type_1", "type_2"], vocab, "type_name"
    )


CREATURE_TYPE_MULTI_HOT_SQL = """
SELECT creature_id, type_name, CASE WHEN s > 0 THEN 1 ELSE 0 END AS any_flag, s AS sum_flag FROM (
  SELECT creature_id, type_name,
         CAST((type_1 IS NOT DISTINCT FROM type_name) AS INTEGER)
       + CAST((type_2 IS NOT DISTINCT FROM type_name) AS INTEGER) AS s
  FROM (SELECT creature_id, type_1, type_2, unnest((SELECT list(type_name) FROM creature_types)) AS type_name
        FROM (SELECT DISTINCT creature_id, type_1, type_2 FROM creatures)))
"""


# Features ------------------------------------------------------------------


def feature_rows(spark: SparkSession, data_dir: str, type_counts: bool = False) -> DataFrame:
    """(creature_id, features, label) of unique creatures with all eight stats present.

    Features are the eight stats and, per listed type, the any-flag over both
    type columns (or the 0-2 count with ``type_counts``): 26 doubles.
    """
    vocab = type_list(spark, data_dir)
    df = _unique(spark, data_dir)
    df = df.where(all_present(STATS))
    counts = encoding.indicator_counts(["type_1", "type_2"], vocab)
    flags = counts if type_counts else [(c > 0).cast("int") for c in counts]
    return df.select(
        "creature_id",
        encoding.assemble([*STATS, *flags]).alias("features"),
        binary_label("legendary").alias("label"),
    )


def all_present(cols: list[str]):
    """True where every listed column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def creature_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """26 features (eight stats, 18 type flags) and the 0/1 label per unique creature."""
    return feature_rows(spark, data_dir)


def standardize_creature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight stats z-scored with mean and sample std over unique creatures."""
    df = _unique(spark, data_dir)
    scaler = fit_scaler(df, STATS, ddof=1)
    return df.select("creature_id", *[scaler.scaled(c).alias(c) for c in STATS])


STANDARDIZE_CREATURE_STATS_SQL = "WITH c AS (SELECT DISTINCT * FROM creatures) SELECT creature_id, " + ", ".join(
    f"CASE WHEN (SELECT stddev_samp({s}) FROM c) > 0 THEN ({s} - (SELECT avg({s}) FROM c)) / "
    f"(SELECT stddev_samp({s}) FROM c) WHEN {s} IS NULL THEN NULL ELSE 0.0 END AS {s}"
    for s in STATS
) + " FROM c"


# Splits --------------------------------------------------------------------


def creature_train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded split with exactly floor(0.75 n) 'train' rows."""
    df = _unique(spark, data_dir).select("creature_id")
    return splits.train_test_split(df, "creature_id", seed, 0.75)


def creature_kfold_assign(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded five folds of floor(n / 5) creatures; leftovers get NULL."""
    df = _unique(spark, data_dir).select("creature_id")
    return splits.kfold_assign(df, "creature_id", FOLDS, seed)


def creature_stratified_kfold(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Five folds keeping the legendary share: per label, fold sizes differ by at most one."""
    df = _unique(spark, data_dir).select("creature_id", binary_label("legendary").alias("label"))
    return splits.stratified_kfold(df, "creature_id", "label", FOLDS, seed).select("creature_id", "fold")


# Classifier ----------------------------------------------------------------

_COEF_NAMES = [f"f{i}" for i in range(len(STATS) + 18)] + ["intercept"]


def _coefficient_rows(spark: SparkSession, names: list[str], values: list[float], col: str = "value") -> DataFrame:
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)], f"coefficient string, {col} double")


def legendary_loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean loss (ln 2) and mean gradient at all-zero coefficients, one row per coefficient."""
    feats = feature_rows(spark, data_dir)
    d = len(STATS) + len(type_list(spark, data_dir))
    agg = logistic.loss_gradient(feats, "features", "label", [0.0] * d, 0.0)
    names = F.array(*[F.lit(f"f{i}") for i in range(d)], F.lit("intercept"))
    return agg.select(
        F.inline(F.arrays_zip(names.alias("coefficient"), F.col("gradient").alias("gradient"))), "loss"
    )


def _fit_standardized(feats: DataFrame, d: int, ddof: int = 1, l2: float = 0.0) -> LogisticModel:
    """Standardise with statistics of the cached blocks, then fit one model on them."""
    blocks = blk.to_blocks(feats)
    try:
        mean, std = blk.block_moments(blocks, d, ddof)
        return logistic.newton_fit(blocks, d, [ModelSpec(None, mean, std)], l2=l2)[0]
    finally:
        blk.release(blocks)


def legendary_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression on standardised features: f0..f25 and intercept."""
    feats = feature_rows(spark, data_dir)
    d = len(STATS) + len(type_list(spark, data_dir))
    model = _fit_standardized(feats, d)
    names = [f"f{i}" for i in range(d)] + ["intercept"]
    return _coefficient_rows(spark, names, [*model.coef, model.intercept])


# The fixed linear score of the given model: z = 0.02 * total - 12.
GIVEN_TOTAL_WEIGHT = 0.02
GIVEN_INTERCEPT = -12.0


def _given_score():
    return F.col("total").cast("double") * F.lit(GIVEN_TOTAL_WEIGHT) + F.lit(GIVEN_INTERCEPT)


def legendary_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and class under the given model z = 0.02 total - 12, every row."""
    df = _creatures(spark, data_dir)
    z = _given_score()
    return df.select(
        "creature_id",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("probability"),
        F.when(z > 0, 1.0).otherwise(0.0).alias("prediction"),
    )


LEGENDARY_PREDICT_SQL = """
SELECT creature_id, 1.0 / (1.0 + exp(-(0.02 * total - 12.0))) AS probability,
       CASE WHEN 0.02 * total - 12.0 > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction FROM creatures
"""


def legendary_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows where the given model's class equals the label."""
    df = _creatures(spark, data_dir)
    pred = F.when(_given_score() > 0, 1.0).otherwise(0.0)
    hit = (pred == binary_label("legendary")).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


LEGENDARY_ACCURACY_SQL = """
SELECT count(*) AS n, avg(CASE WHEN (CASE WHEN 0.02 * total - 12.0 > 0 THEN 1.0 ELSE 0.0 END)
  = (CASE WHEN legendary = 'True' THEN 1.0 ELSE 0.0 END) THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM creatures
"""


def legendary_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and ROC area of the given model, in one row.

    Rows are first counted per score. A score is a function of the whole-number stat
    total, so the running count for the ROC area only sees one row per possible total.
    """
    rows = _creatures(spark, data_dir).select(_given_score().alias("z"), binary_label("legendary").alias("label"))
    scores = rows.groupBy("z").agg(F.count_if(F.expr("label = 1")).alias("pos"), F.count_if(F.expr("label = 0")).alias("neg"))
    lower = Window.orderBy("z").rowsBetween(Window.unboundedPreceding, -1)
    scores = scores.withColumn("below", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    total = lambda x: F.coalesce(F.sum(x), F.lit(0))
    hit = F.coalesce(F.col("z") > 0, F.lit(False))
    counts = scores.agg(
        total(F.when(hit, F.col("pos"))).alias("tp"), total(F.when(hit, F.col("neg"))).alias("fp"),
        total(F.when(~hit, F.col("pos"))).alias("fn"), total(F.when(~hit, F.col("neg"))).alias("tn"),
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2)).alias("wins"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    pairs = (tp + fn).cast("double") * (fp + tn)
    return counts.select(
        (tp + fp + fn + tn).alias("n"), "tp", "fp", "fn", "tn",
        share(tp, tp + fp).alias("precision"), share(tp, tp + fn).alias("recall"),
        share(2 * tp, 2 * tp + fp + fn).alias("f1"), F.when(pairs > 0, F.col("wins") / pairs).alias("auc"),
    )


LEGENDARY_CLASSIFIER_REPORT_SQL = """
WITH r AS (SELECT 0.02::DOUBLE * total - 12 AS z, coalesce(legendary = 'True', false) AS y FROM creatures),
     c AS (SELECT count(*) AS n, count(*) FILTER (z > 0 AND y) AS tp, count(*) FILTER (z > 0 AND NOT y) AS fp,
                  count(*) FILTER (z <= 0 AND y) AS fn, count(*) FILTER (z <= 0 AND NOT y) AS tn FROM r),
     a AS (SELECT avg(CASE WHEN p.z > q.z THEN 1.0 WHEN p.z = q.z THEN 0.5 ELSE 0.0 END) AS auc
           FROM r p JOIN r q ON p.y AND NOT q.y)
SELECT c.*, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, auc
FROM c, a
"""


def legendary_cv_accuracy(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Five-fold accuracy of unpenalised logistic regression, scaler refitted per fold."""
    d = len(STATS) + len(type_list(spark, data_dir))
    folded = splits.kfold_assign(feature_rows(spark, data_dir), "creature_id", FOLDS, seed)
    blocks = blk.to_blocks(folded, fold="fold")
    try:
        scalers = blk.fold_moments(blocks, d, FOLDS)
        models = logistic.newton_fit(blocks, d, [ModelSpec(m, *scalers[m]) for m in range(FOLDS)])
        counts = logistic.confusion(blocks, models, range(FOLDS)).tolist()
    finally:
        blk.release(blocks)
    rows = [(m, tp + fp + fn + tn, (tp + tn) / (tp + fp + fn + tn)) for m, (tp, fp, fn, tn) in enumerate(counts)]
    return spark.createDataFrame(rows, "fold int, n bigint, accuracy double")


def legendary_cv_f1(spark: SparkSession, data_dir: str, seed: int = SEED, c: float = 1.0) -> DataFrame:
    """Stratified five-fold F1 of the positive class for L2 (C = 1) logistic regression.

    Features are those of the penalised descent: stats and 0-2 type counts,
    standardised with the population std over all rows, then one model per
    held-out fold.
    """
    d = len(STATS) + len(type_list(spark, data_dir))
    raw = feature_rows(spark, data_dir, type_counts=True)
    blocks = blk.to_blocks(splits.stratified_kfold(raw, "creature_id", "label", FOLDS, seed), fold="fold")
    try:
        scaler = blk.block_moments(blocks, d, ddof=0)
        models = logistic.newton_fit(blocks, d, [ModelSpec(m, *scaler) for m in range(FOLDS)], l2=1.0 / c)
        counts = logistic.confusion(blocks, models, range(FOLDS)).tolist()
    finally:
        blk.release(blocks)
    f1 = lambda tp, fp, fn: 2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0
    rows = [(m, tp + fp + fn + tn, f1(tp, fp, fn)) for m, (tp, fp, fn, tn) in enumerate(counts) if tp + fp + fn + tn]
    return spark.createDataFrame(rows, "fold int, n bigint, f1 double")


def legendary_holdout_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """End-to-end classifier job; returns (creature_id, label, prediction) of the test rows.

    Features and label, a seeded exact 75/25 split, 5-fold cross-validated
    accuracy on the train part (scaler refitted per fold), scaler and
    unpenalised model fitted on train, train and test accuracy. The five
    fold models and the final model share every pass over the train blocks.
    Writes the test predictions with their key (``predictions``, CSV) and the
    metrics (``metrics``, JSON) below ``output_dir`` (a fresh folder when not
    given).
    """
    out = output_dir or fresh_output_dir(spark, "legendary-holdout")
    d = len(STATS) + len(type_list(spark, data_dir))
    split = materialize(splits.train_test_split(feature_rows(spark, data_dir), "creature_id", seed, 0.75))
    train = split.where(F.col("split") == "train").drop("split")
    blocks = blk.to_blocks(splits.kfold_assign(train, "creature_id", FOLDS, seed), fold="fold")
    held = [*range(FOLDS), None]
    try:
        scalers = blk.fold_moments(blocks, d, FOLDS)
        models = logistic.newton_fit(blocks, d, [ModelSpec(m, *s) for m, s in zip(held, scalers)])
        counts = logistic.confusion(blocks, models, held)
    finally:
        blk.release(blocks)
    *fold_scores, train_accuracy = ((counts[:, 0] + counts[:, 3]) / counts.sum(axis=1)).tolist()
    test = split.where(F.col("split") == "test")
    test = test.select("creature_id", "label", models[-1].predict("features").alias("prediction"))
    write_predictions(test, f"{out}/predictions", key="creature_id")
    test_accuracy = test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    cv_accuracy = float(np.mean(fold_scores))
    metrics = spark.createDataFrame(
        [(fold_scores, cv_accuracy, train_accuracy, test_accuracy)],
        "cv_fold_accuracy array<double>, cv_accuracy double, train_accuracy double, test_accuracy double",
    )
    metrics.coalesce(1).write.mode("errorifexists").json(f"{out}/metrics")
    log.info("cross-validated accuracy %s, train %s, test %s", cv_accuracy, train_accuracy, test_accuracy)
    return test


DESCENT_STEPS = 1200
DESCENT_LEARNING_RATE = 1.2
DESCENT_PENALTY = 0.5


def penalised_descent(spark: SparkSession, data_dir: str, steps: int = DESCENT_STEPS):
    """Run the penalised fixed-step descent; returns (theta, losses, n, feature rows, model)."""
    raw = feature_rows(spark, data_dir, type_counts=True)
    d = len(STATS) + len(type_list(spark, data_dir))
    blocks = blk.to_blocks(raw)
    try:
        mean, std = blk.block_moments(blocks, d, ddof=0)
        theta, losses, n = logistic.fixed_step_descent(
            blocks, d + 1, steps, DESCENT_LEARNING_RATE, DESCENT_PENALTY, mean=mean, std=std, append_ones=True
        )
    finally:
        blk.release(blocks)
    return theta, losses, n, raw, LogisticModel(theta[:-1], float(theta[-1]), mean, std)


def legendary_penalised_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log-loss after each of the 1,200 penalised descent steps."""
    _, losses, _, _, _ = penalised_descent(spark, data_dir)
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(losses)], "step int, loss double")


def legendary_penalised_descent_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows used, final loss and training accuracy of the descent's last coefficients."""
    _, losses, n, rows, model = penalised_descent(spark, data_dir)
    hit = (model.predict("features") == F.col("label")).cast("double")
    acc = rows.agg(F.avg(hit).alias("accuracy")).first()["accuracy"]
    return spark.createDataFrame([(n, losses[-1] if losses else None, acc)], "n bigint, final_loss double, accuracy double")
