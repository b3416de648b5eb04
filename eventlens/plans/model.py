"""Repurchase model: a logistic regression on the basket features, and ROC analysis.

Training uses Spark ML's distributed L-BFGS; ROC points and AUC are computed
as distributed aggregates over distinct score values, never by collecting
scores.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.windows import suffix_sums
from eventlens.plans.basket import FEATURES, _tables, feature_table, label_examples
from eventlens.session import checkpoint_root, scratch_path

TRAIN_SHARE = 70


def assemble_features(df: DataFrame, columns=FEATURES, out: str = "features") -> DataFrame:
    """Vector of the feature columns in order; missing values count as 0."""
    filled = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns})
    return VectorAssembler(inputCols=list(columns), outputCol=out).transform(filled)


def pair_split(df: DataFrame, keys=("user_id", "product_id"), train_share: int = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """Split by a fixed hash of the key columns: equal pairs share a side and reruns agree."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(100))
    return df.where(bucket < train_share), df.where(bucket >= train_share)


def train_test_split(df: DataFrame, keys=("user_id", "product_id"), fraction: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """About ``fraction`` of key pairs for training and the rest for testing, by a fixed hash of the keys."""
    return pair_split(df, keys, int(round(fraction * 100)))


@dataclass
class TrainingResult:
    model: LogisticRegressionModel
    terms: list[tuple[str, float]]
    loss_history: list[float]
    train_auc: float | None = None
    test_auc: float | None = None
    extras: dict = field(default_factory=dict)


def train_repurchase_model(
    train: DataFrame, test: DataFrame | None = None, max_iter: int = 10, model_path: str | None = None
) -> TrainingResult:
    """Fit the repurchase logistic model and report its terms, loss per iteration and AUCs.

    Settings: intercept, standardised features, no regularisation, tolerance
    1e-6. Coefficients are reported on the original feature scale.
    """
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.0, elasticNetParam=0.0,
        standardization=True, tol=1e-6, fitIntercept=True,
    )
    model = lr.fit(assemble_features(train).select("features", F.col("label").cast("double").alias("label")))
    if model_path:
        model.write().save(model_path)
    terms = list(zip(FEATURES, model.coefficients.toArray().tolist())) + [("intercept", float(model.intercept))]
    result = TrainingResult(model, terms, list(model.summary.objectiveHistory))
    score = probability(terms).alias("score")
    scored = train.select("label", score, F.lit("train").alias("part"))
    if test is not None:
        scored = scored.unionByName(test.select("label", score, F.lit("test").alias("part")))
    aucs = {r["part"]: r["auc"] for r in area_under_roc(scored, "score", "label", group="part").collect()}
    result.train_auc, result.test_auc = aucs.get("train"), aucs.get("test")
    return result


def log_odds(terms: list[tuple[str, float]]) -> Column:
    """The model's log-odds of label 1: intercept plus coefficient times feature, missing values counting as 0."""
    coef = dict(terms)
    margin: Column = F.lit(coef["intercept"])
    for c in FEATURES:
        margin = margin + F.lit(coef[c]) * F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return margin


def probability(terms: list[tuple[str, float]]) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds(terms)))


def mean_log_loss(df: DataFrame, terms: list[tuple[str, float]]) -> float:
    """Mean logistic loss of the given terms (feature coefficients and intercept) over ``df``."""
    margin, y = log_odds(terms), F.col("label").cast("double")
    loss = F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0.0)) - y * margin
    return df.agg(F.avg(loss)).first()[0]


def _threshold_counts(scored: DataFrame, score: str, label: str, group: str | None = None) -> DataFrame:
    keys = [group] if group else []
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(*keys, F.col(score).cast("double").alias("threshold"))
        .agg(
            F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
            F.count(F.when(F.col(label) != 1, 1)).alias("neg"),
        )
    )


def roc_curve(scored: DataFrame, score: str, label: str) -> DataFrame:
    """``threshold, fpr, tpr``: one point per distinct score, counting rows with score at least it.

    A rate over a label that no row has is null.
    """
    counts = suffix_sums(_threshold_counts(scored, score, label), "threshold", ["pos", "neg"])
    return counts.select(
        "threshold",
        F.try_divide("ge_neg", "total_neg").cast("double").alias("fpr"),
        F.try_divide("ge_pos", "total_pos").cast("double").alias("tpr"),
    )


def area_under_roc(scored: DataFrame, score: str, label: str, group: str | None = None) -> DataFrame:
    """``[group,] examples, auc``: the trapezoidal area under :func:`roc_curve`, per group if given.

    Computed as the chance that a positive outscores a negative with ties
    counting one half, summed per distinct score in one aggregate.
    """
    keys = [group] if group else []
    counts = suffix_sums(_threshold_counts(scored, score, label, group), "threshold", ["pos", "neg"], keys=keys)
    below = F.col("total_neg") - F.col("ge_neg")
    wins = F.col("pos") * (below + F.col("neg") * F.lit(0.5))
    return counts.groupBy(*keys).agg(
        (F.sum("pos") + F.sum("neg")).alias("examples"),
        F.try_divide(F.sum(wins), F.first("total_pos") * F.first("total_neg")).cast("double").alias("auc"),
    )


# ---- table jobs ------------------------------------------------------------

def _examples(spark, base_dir):
    orders, lines = _tables(spark, base_dir)
    return label_examples(feature_table(orders, lines), orders, lines)


def _trained(spark: SparkSession, base_dir: str) -> TrainingResult:
    """Fit on a 70/30 pair split, and save the model and its report below the shared checkpoint folder.

    The labelled examples are written there once before fitting: the fit
    passes over them once per iteration and scoring reads them twice more,
    and a lost executor then re-reads them instead of recomputing the joins.
    """
    checkpoint_root(spark)
    train, test = pair_split(_examples(spark, base_dir).checkpoint(eager=True))
    path = scratch_path(spark, "repurchase-model")
    result = train_repurchase_model(train, test, model_path=f"{path}/model")
    model_report(spark, result).write.parquet(f"{path}/report")
    return result


def model_report(spark: SparkSession, result: TrainingResult) -> DataFrame:
    """``measure, iteration, value``: the loss after each iteration, and the areas under the ROC curve."""
    rows = [("loss", i, float(loss)) for i, loss in enumerate(result.loss_history)]
    rows += [("auc_train", None, result.train_auc), ("auc_test", None, result.test_auc)]
    return spark.createDataFrame(rows, "measure string, iteration int, value double")


def repurchase_model_training_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per term of the fitted model."""
    return spark.createDataFrame(_trained(spark, base_dir).terms, "term string, coefficient double")


def repurchase_model_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the repurchase model learned."""
    return model_report(spark, _trained(spark, base_dir))


def repurchase_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every user with an order still to come, how likely each product bought before is to be in it."""
    terms = _trained(spark, base_dir).terms
    orders, lines = _tables(spark, base_dir)
    waiting = orders.where(F.col("eval_set") == "test").select("user_id").distinct()
    pairs = feature_table(orders, lines).select("user_id", "product_id", *FEATURES).join(waiting, "user_id", "left_semi")
    return pairs.select("user_id", "product_id", probability(terms).alias("probability")).distinct()


def repurchase_roc_curve_job(spark, base_dir):
    return roc_curve(_examples(spark, base_dir), "prod_rod_rate", "label")


def repurchase_auc_job(spark, base_dir):
    auc = area_under_roc(_examples(spark, base_dir), "prod_rod_rate", "label")
    return auc.select(F.lit("prod_rod_rate").alias("score_name"), "examples", "auc")


# ---- equivalent SQL, run by the tests in an embedded engine ---------------

def _examples_sql() -> str:
    from eventlens.plans.basket import REPURCHASE_EXAMPLES_SQL

    return REPURCHASE_EXAMPLES_SQL


REPURCHASE_ROC_CURVE_SQL = f"""
WITH e AS ({_examples_sql()}),
c AS (SELECT CAST(prod_rod_rate AS DOUBLE) AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM e WHERE prod_rod_rate IS NOT NULL GROUP BY 1),
s AS (SELECT threshold, sum(pos) OVER (ORDER BY threshold DESC) AS ge_pos, sum(neg) OVER (ORDER BY threshold DESC) AS ge_neg,
             sum(pos) OVER () AS p, sum(neg) OVER () AS n FROM c)
SELECT threshold, ge_neg / nullif(n, 0) AS fpr, ge_pos / nullif(p, 0) AS tpr FROM s
"""

REPURCHASE_AUC_SQL = f"""
WITH e AS ({_examples_sql()}),
c AS (SELECT CAST(prod_rod_rate AS DOUBLE) AS t, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM e WHERE prod_rod_rate IS NOT NULL GROUP BY 1),
s AS (SELECT *, sum(neg) OVER (ORDER BY t ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below,
             sum(pos) OVER () AS p, sum(neg) OVER () AS n FROM c)
SELECT 'prod_rod_rate' AS score_name, CAST(sum(pos) + sum(neg) AS BIGINT) AS examples,
       sum(pos * (coalesce(below, 0) + 0.5 * neg)) / nullif(any_value(p) * any_value(n), 0) AS auc
FROM s
"""
