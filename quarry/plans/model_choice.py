"""Which model suits the data: candidates trained on the same rows and scored on the same held-out rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.classification import gaussian_nb_fit, gaussian_nb_score
from quarry.operators.features import apply_scaler, fit_scaler, polynomial_terms, random_split
from quarry.operators.linalg import covariance_from_gram, gram_summary
from quarry.operators.regression import Moments, lasso, ols
from quarry.operators.relational import drop_missing
from quarry.plans.cars import PRICE_FEATURES, car_unit_parsing
from quarry.plans.patients import MODEL_FEATURES, model_rows

SEED = 42
TEST_SHARE = 0.2
TREE_DEPTH = 5


def _car_rows(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Sold cars with every feature known, split, and the feature names; category levels become indicators."""
    parsed = car_unit_parsing(spark, root)
    columns = {c: F.col(c).cast("double") for c in (*PRICE_FEATURES, "price")}
    for c in ("fuel_type", "transmission"):
        # A handful of category names; the first is told by the absence of the others.
        levels = sorted(r[0] for r in parsed.select(c).distinct().collect() if r[0] is not None)
        columns |= {f"{c}_{k}": F.col(c).eqNullSafe(level).cast("double") for k, level in enumerate(levels) if k}
    rows = drop_missing(parsed.select("listing_id", *[x.alias(c) for c, x in columns.items()]), [*PRICE_FEATURES, "price"])
    return random_split(rows, "listing_id", TEST_SHARE, SEED, exact=True), [c for c in columns if c != "price"]


def _squared_error(gram: tuple, intercept: float, slopes: np.ndarray) -> float:
    """Sum of squared errors of a linear model, from the sums over rows of (terms, target)."""
    n, total, products = gram
    w = np.append(-slopes, 1.0)
    return float(w @ products @ w - 2 * intercept * (w @ total) + n * intercept ** 2)


def car_price_model_comparison(spark: SparkSession, root: str, ridge: float = 10.0, penalty: float = 0.3) -> DataFrame:
    """Linear, polynomial, ridge, lasso and tree models of used-car price, the best one marked.

    The linear models are fitted and scored from one pass over each side of the split. Without cars
    to train on there are no rows; without test cars the test scores are null.
    """
    rows, names = _car_rows(spark, root)
    rows = rows.cache()
    fitted = {r["column_name"]: (r["mean"], r["sd"]) for r in fit_scaler(rows.where("NOT is_test"), names, ddof=0).collect()}
    fitted = {c: p for c, p in fitted.items() if p[1]}  # constant columns tell nothing
    schema = "model string, train_rows long, test_rows long, train_r2 double, test_r2 double, test_mse double, best boolean"
    if not fitted:
        return spark.createDataFrame([], schema)
    scaled = apply_scaler(rows, fitted, keep=["is_test", "price"])
    terms = polynomial_terms(list(fitted), 2)[1:]
    wide = scaled.select("is_test", F.array(*[x for _, x in terms], F.col("price")).alias("v"))
    train, test = (gram_summary(wide.where(side), "v", len(terms) + 1) for side in ("NOT is_test", "is_test"))

    def summary(size: int) -> Moments:
        """Moments of the first ``size`` terms and the price."""
        keep = [*range(size), len(terms)]
        cov = covariance_from_gram(*train, ddof=0)
        return Moments([str(k) for k in keep], train[0], (train[1] / train[0])[keep], cov[np.ix_(keep, keep)])

    def least_squares(m: Moments) -> tuple[float, np.ndarray]:
        # The square of an indicator depends on the indicator, so that only the pseudo-inverse exists.
        xx, xy, _ = m.feature_block(len(m.names) - 1)
        slopes = np.linalg.pinv(xx, rcond=1e-10, hermitian=True) @ xy
        return m.mean[-1] - slopes @ m.mean[:-1], slopes

    every = summary(len(terms))
    models = {"linear": least_squares(summary(len(fitted))), "polynomial": least_squares(every),
              "ridge": ols(every, ridge)[:2], "lasso": lasso(every, penalty, tol=1e-9)}
    errors = {}
    for name, (intercept, slopes) in models.items():
        slopes = np.append(slopes, np.zeros(len(terms) - len(slopes)))
        errors[name] = [_squared_error(gram, intercept, slopes) for gram in (train, test)]

    vectors = VectorAssembler(inputCols=list(fitted), outputCol="features").transform(scaled)
    tree = DecisionTreeRegressor(maxDepth=TREE_DEPTH, labelCol="price", seed=SEED).fit(vectors.where("NOT is_test"))
    loss = dict(tree.transform(vectors).groupBy("is_test").agg(F.sum((F.col("prediction") - F.col("price")) ** 2)).collect())
    errors["tree"] = [loss.get(False, 0.0), loss.get(True, 0.0)]
    rows.unpersist()

    spread = [g[2][-1, -1] - g[1][-1] ** 2 / g[0] if g[0] else 0.0 for g in (train, test)]
    best = min(errors, key=lambda name: (errors[name][1], name)) if test[0] else None
    return spark.createDataFrame([
        (name, train[0], test[0], *(float(1 - e / s) if s > 0 else None for e, s in zip(error, spread)),
         float(error[1] / test[0]) if test[0] else None, name == best) for name, error in errors.items()], schema)


def _heart_probabilities(train: DataFrame, test: DataFrame) -> dict[str, DataFrame]:
    """Per model the test patients' (chd, p), where p is the probability of heart disease."""
    classes = {r[0] for r in train.select("chd").distinct().collect()}
    names = ("naive_bayes", "logistic", "gini_tree", "entropy_tree")
    if len(classes) < 2:  # nothing to tell apart
        return {name: test.select("chd", F.lit(max(classes, default=0.0)).alias("p")) for name in names}
    bayes = gaussian_nb_fit(train, MODEL_FEATURES, "chd")
    odds = gaussian_nb_score(bayes, 1, MODEL_FEATURES) - gaussian_nb_score(bayes, 0, MODEL_FEATURES)
    found = {"naive_bayes": test.select("chd", F.coalesce(1 / (1 + F.exp(-odds)), F.lit(bayes[1.0]["prior"])).alias("p"))}
    vectors = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features")
    tree = {"labelCol": "chd", "maxDepth": TREE_DEPTH, "seed": SEED}
    for name, model in zip(names[1:], (LogisticRegression(labelCol="chd"), DecisionTreeClassifier(impurity="gini", **tree),
                                       DecisionTreeClassifier(impurity="entropy", **tree))):
        scored = model.fit(vectors.transform(train)).transform(vectors.transform(test))
        found[name] = scored.select("chd", vector_to_array("probability")[1].alias("p"))
    return found


def ranking_quality(scored: DataFrame, label: str, score: str) -> float | None:
    """Share of pairs of a positive and a negative row that ``score`` puts in order; equal scores count half.

    Null if there is no such pair.
    """
    if scored.select(label).distinct().count() < 2:
        return None
    pairs = scored.select(F.col(label).alias("label"), array_to_vector(F.array(1 - F.col(score), F.col(score))).alias("raw"))
    # Without bins every distinct score is a threshold of its own.
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="raw", numBins=0).evaluate(pairs)


def heart_classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes, logistic, Gini-tree and entropy-tree classifiers of heart disease, the best one marked.

    The best ranks held-out patients best; among equals it is the alphabetically first.
    """
    rows = random_split(model_rows(spark, root), "patient_id", TEST_SHARE, SEED, exact=True).cache()
    train, test = rows.where("NOT is_test"), rows.where("is_test")
    sizes = train.count(), test.count()
    right = F.avg(((F.col("p") >= 0.5) == (F.col("chd") == 1)).cast("double"))
    quality = {name: (scored.agg(right).first()[0], ranking_quality(scored, "chd", "p"))
               for name, scored in _heart_probabilities(train, test).items()}
    rows.unpersist()
    best = min(quality, key=lambda name: (-(quality[name][1] or 0.0), name))
    return spark.createDataFrame([(name, *sizes, *q, name == best) for name, q in quality.items()],
                                 "model string, train_rows long, test_rows long, accuracy double, auc double, best boolean")
