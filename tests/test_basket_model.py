import pytest

from eventlens.plans import basket, model
from tests.oracle import assert_same, duck

JOBS = [
    (basket.repurchase_feature_table_job, basket.REPURCHASE_FEATURE_TABLE_SQL),
    (basket.user_product_features_job, basket.USER_PRODUCT_FEATURES_SQL),
    (basket.repurchase_examples_job, basket.REPURCHASE_EXAMPLES_SQL),
    (basket.product_features_job, basket.PRODUCT_FEATURES_SQL),
    (basket.user_features_job, basket.USER_FEATURES_SQL),
    (basket.products_bought_together_job, basket.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (model.repurchase_roc_curve_job, model.REPURCHASE_ROC_CURVE_SQL),
    (model.repurchase_auc_job, model.REPURCHASE_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for base in (sf001, odd_dir):
        assert_same(job(spark, base), duck(base), sql)


def test_day_gap_golden(spark):
    orders = spark.createDataFrame(
        [(1, 7, "prior", ""), (2, 7, "prior", "6.0"), (3, 7, "train", "9.0"), (4, 7, "prior", None)],
        "order_id long, user_id long, eval_set string, days_since_prior_order string",
    )
    row = basket.user_order_features(orders).first()
    assert row.user_avg_day_gap == 5.0 and row.user_ord_cnt == 4


def test_training_reaches_optimum(spark, sf001):
    examples = model._examples(spark, sf001).cache()
    train, test = model.pair_split(examples)
    n_all, n_train = examples.count(), train.count()
    assert abs(n_train / n_all - 0.70) < 0.03
    result = model.train_repurchase_model(train, test)
    assert [t for t, _ in result.terms] == model.FEATURES + ["intercept"]
    assert result.loss_history[-1] <= result.loss_history[0]
    best = model.train_repurchase_model(train, None, max_iter=200)
    loss = model.mean_log_loss(train, result.terms)
    optimum = model.mean_log_loss(train, best.terms)
    assert loss <= optimum * 1.01
    assert 0.0 <= result.train_auc <= 1.0 and 0.0 <= result.test_auc <= 1.0
    examples.unpersist()


def test_grouped_auc_matches_separate(spark, sf001):
    from pyspark.sql import functions as F

    scored = model._examples(spark, sf001).withColumn("part", F.when(F.pmod(F.xxhash64("user_id"), F.lit(2)) == 0, "a").otherwise("b"))
    grouped = {r.part: (r.examples, r.auc) for r in model.area_under_roc(scored, "prod_rod_rate", "label", group="part").collect()}
    for part in ("a", "b"):
        alone = model.area_under_roc(scored.where(F.col("part") == part), "prod_rod_rate", "label").first()
        assert grouped[part][0] == alone.examples
        assert abs(grouped[part][1] - alone.auc) < 1e-12


def test_report_and_predictions(spark, sf001):
    from eventlens.plans import model
    from eventlens.plans.common import read

    report = model.repurchase_model_report_job(spark, sf001).collect()
    losses = [r.value for r in report if r.measure == "loss"]
    assert [r.iteration for r in report if r.measure == "loss"] == list(range(len(losses))) and 2 <= len(losses) <= 11
    assert losses == sorted(losses, reverse=True)
    assert all(0.5 <= r.value <= 1 for r in report if r.measure != "loss")
    predicted = model.repurchase_predictions_job(spark, sf001).cache()
    waiting = read(spark, sf001, "basket_orders").where("eval_set = 'test'").select("user_id")
    expected = basket.repurchase_feature_table_job(spark, sf001).join(waiting, "user_id", "left_semi").select("user_id", "product_id").distinct()
    assert predicted.count() == expected.count() == predicted.join(expected, ["user_id", "product_id"]).count() > 0
    assert predicted.where("probability <= 0 OR probability >= 1").count() == 0
