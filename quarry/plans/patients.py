"""Heart-disease patients: tests, summaries, imputation, scaling, decompositions and classifiers.

Input table ``patients``: one row per patient with measurements, a free-text family history
(Present/Absent in varying case and spacing) and ``chd`` (1, 0, or null when unlabelled).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, \
    MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.classification import classification_report, confusion_long, gaussian_nb_fit, \
    gaussian_nb_score, logistic_descent, random_fourier_features, logistic_irls, logit_summary_rows, probability
from quarry.operators.cleaning import impute_group_mode
from quarry.operators.distributions import pair_density, qq_points
from quarry.operators.features import apply_scaler, fit_minmax, fit_scaler, minmax_scale, random_split, stable_hash, \
    stratified_folds
from quarry.operators.linalg import components_frame, gram_summary, leading_eigen, singular_values
from quarry.operators.profile import crosstab, group_shares
from quarry.operators.relational import bucketize
from quarry.operators.shared_passes import descend_by_link, kernel_svm_grid, sigmoid_link, tanh_link
from quarry.operators.stats import covariance_pairs, normality_k2, shapiro_wilk, t_tests
from quarry.session import read_table, scratch_path
from quarry.sources.files import write_delimited

MEASURES = ["sbp", "tobacco", "ldl", "adiposity", "typea", "obesity", "alcohol", "age"]
MODEL_FEATURES = ["sbp", "tobacco", "ldl", "adiposity", "famhist", "typea", "obesity", "alcohol", "age"]
SEED = 42
FOLDS = 5


def _patients(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "patients")


def famhist_flag(col: str = "famhist"):
    """1 when the trimmed, lower-cased family history is 'present', else 0 (null included)."""
    return F.when(F.lower(F.trim(F.col(col))) == "present", 1).otherwise(0)


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled patients with every model feature present; famhist as 0/1."""
    p = _patients(spark, root).where(F.col("famhist").isNotNull()).withColumn("famhist", famhist_flag())
    cond = F.col("chd").isNotNull()
    for c in MODEL_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return p.where(cond).select("patient_id", *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES],
                                F.col("chd").cast("double").alias("chd"))


def _split(df: DataFrame, test_share: int = 20):
    flagged = df.withColumn("_test", (stable_hash(SEED, "patient_id") % 100) < test_share)
    return flagged.where(~F.col("_test")).drop("_test"), flagged.where(F.col("_test")).drop("_test")


def heart_logit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unpenalised logistic regression without a constant: coefficients, standard errors from
    the inverse Fisher information, z-scores and two-sided p-values."""
    rows = model_rows(spark, root)
    w, cov, ok = logistic_irls(rows, MODEL_FEATURES, "chd", intercept=False)
    return spark.createDataFrame(logit_summary_rows(MODEL_FEATURES, w, cov, ok),
                                 "term string, coefficient double, std_error double, z double, p_value double")


def heart_logit_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Predicted probability of heart disease per modelled patient; null if the fit did not converge."""
    rows = model_rows(spark, root)
    w, _, ok = logistic_irls(rows, MODEL_FEATURES, "chd", intercept=False)
    found = probability(w, MODEL_FEATURES, intercept=False) if ok else F.lit(None).cast("double")
    return rows.select("patient_id", found.alias("probability"))


NB_FEATURES = ["sbp", "tobacco", "ldl", "adiposity", "typea", "obesity", "alcohol", "age"]


def patient_gaussian_nb(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes fitted on labelled patients, scoring the unlabelled ones."""
    p = _patients(spark, root)
    complete = F.lit(True)
    for c in NB_FEATURES:
        complete = complete & F.col(c).isNotNull()
    train = p.where(complete & F.col("chd").isNotNull())
    params = gaussian_nb_fit(train, NB_FEATURES, "chd")
    s0, s1 = gaussian_nb_score(params, 0, NB_FEATURES), gaussian_nb_score(params, 1, NB_FEATURES)
    out = p.where(complete & F.col("chd").isNull()).select("patient_id", s0.alias("score_0"), s1.alias("score_1"))
    return out.withColumn("predicted", F.when(F.col("score_1") > F.col("score_0"), 1).otherwise(0).cast("bigint"))


_NB_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in NB_FEATURES)
_NB_LOGPDF = " + ".join(
    f"(-ln(s.s_{c}) - 0.5 * ln(2 * pi()) - ((p.{c} - s.m_{c}) / s.s_{c}) * ((p.{c} - s.m_{c}) / s.s_{c}) / 2)"
    for c in NB_FEATURES)
PATIENT_GAUSSIAN_NB_SQL = f"""
WITH t AS (SELECT * FROM patients WHERE chd IS NOT NULL AND {_NB_COMPLETE}),
s AS (SELECT chd, count(*) * 1.0 / (SELECT count(*) FROM t) AS prior,
             {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in NB_FEATURES)}
      FROM t GROUP BY chd),
sc AS (SELECT p.patient_id, s.chd, ln(s.prior) + {_NB_LOGPDF} AS score
       FROM patients p, s WHERE p.chd IS NULL AND {" AND ".join(f"p.{c} IS NOT NULL" for c in NB_FEATURES)})
SELECT patient_id, max(score) FILTER (WHERE chd = 0) AS score_0, max(score) FILTER (WHERE chd = 1) AS score_1,
       CAST(CASE WHEN max(score) FILTER (WHERE chd = 1) > max(score) FILTER (WHERE chd = 0) THEN 1 ELSE 0 END AS BIGINT) AS predicted
FROM sc GROUP BY patient_id
"""


def _fit_tree(train: DataFrame, impurity: str, depth: int = 5):
    asm = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features")
    model = DecisionTreeClassifier(maxDepth=depth, impurity=impurity, labelCol="chd", seed=SEED) \
        .fit(asm.transform(train))
    return asm, model


def _holdout_accuracy(model, asm, test: DataFrame) -> DataFrame:
    return model.transform(asm.transform(test)).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("chd")).cast("double")).alias("accuracy"))


def patient_tree_classifier(spark: SparkSession, root: str, impurity: str = "gini") -> DataFrame:
    """Decision tree (depth at most 5) of heart disease with hold-out accuracy."""
    train, test = _split(model_rows(spark, root).cache())
    asm, model = _fit_tree(train, impurity)
    acc = _holdout_accuracy(model, asm, test)
    return acc.select(F.lit(train.count()).cast("bigint").alias("train_rows"), "test_rows",
                      F.lit(model.depth).cast("int").alias("depth"), "accuracy")


def patient_tree_splits(spark: SparkSession, root: str, impurity: str = "gini") -> DataFrame:
    """The fitted tree's nodes: (node, feature, threshold, prediction), in pre-order."""
    train, _ = _split(model_rows(spark, root))
    _, model = _fit_tree(train, impurity)
    rows = []

    def walk(node, idx):
        jn = node
        if jn.getClass().getSimpleName() == "InternalNode":
            split = jn.split()
            rows.append((idx, MODEL_FEATURES[split.featureIndex()], float(split.threshold()), None))
            walk(jn.leftChild(), 2 * idx + 1)
            walk(jn.rightChild(), 2 * idx + 2)
        else:
            rows.append((idx, None, None, float(jn.prediction())))

    walk(model._java_obj.rootNode(), 0)
    return spark.createDataFrame(rows, "node int, feature string, threshold double, prediction double")


def _standardised_split(spark: SparkSession, root: str):
    rows = model_rows(spark, root).cache()
    train, test = _split(rows)
    params = fit_scaler(train, MODEL_FEATURES)
    p = {r["column_name"]: (r["mean"], r["sd"]) for r in params.collect()}
    return apply_scaler(train, p, keep=["patient_id", "chd"]), apply_scaler(test, p, keep=["patient_id", "chd"])


def _fourier_features(d_in: int, n_features: int, gamma: float, seed: int = SEED):
    """Random Fourier features of the RBF kernel exp(-gamma |x - y|^2) (Rahimi and Recht)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d_in, n_features))
    b = rng.uniform(0.0, 2.0 * math.pi, size=n_features)
    return w, b


def _rff_frame(df: DataFrame, w: np.ndarray, b: np.ndarray) -> DataFrame:
    x = F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES])
    return df.select("patient_id", "chd", random_fourier_features(x, w, b).alias("_phi"))


def _fit_svm(train: DataFrame, c: float, gamma: float, n_features: int = 200):
    w, b = _fourier_features(len(MODEL_FEATURES), n_features, gamma)
    tr = _rff_frame(train, w, b)
    data = tr.withColumn("features", array_to_vector("_phi")).cache()
    n = data.count()
    model = LinearSVC(regParam=1.0 / (c * n), maxIter=100, labelCol="chd", featuresCol="features",
                      standardization=False).fit(data)
    return w, b, model, data


def patient_rbf_svm(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """RBF-kernel SVM (C = 1, gamma = 1 / (features * variance)) through random Fourier
    features and a linear SVM; n_support counts training rows with margin at most 1."""
    train, test = _standardised_split(spark, root)
    gamma = 1.0 / len(MODEL_FEATURES)  # standardised features have variance 1
    w, b, model, data = _fit_svm(train, c, gamma)
    scored_train = model.transform(data)
    sv = scored_train.withColumn("_m", vector_to_array("rawPrediction")[1]) \
        .where((F.col("chd") * 2 - 1) * F.col("_m") <= 1).count()
    te = _rff_frame(test, w, b).withColumn("features", array_to_vector("_phi"))
    acc = model.transform(te).agg(F.count(F.lit(1)).alias("test_rows"),
                                  F.avg((F.col("prediction") == F.col("chd")).cast("double")).alias("accuracy"))
    return acc.select(F.lit(train.count()).cast("bigint").alias("train_rows"), "test_rows", "accuracy",
                      F.lit(sv).cast("bigint").alias("n_support"))


GRID_C = (0.1, 1.0, 10.0, 100.0)
GRID_GAMMA = (1.0, 0.1, 0.01, 0.001)


def patient_rbf_svm_grid(spark: SparkSession, root: str, folds: int = FOLDS) -> DataFrame:
    """Fold accuracy of the kernel classifier for every C and gamma, and hold-out accuracy of the best setting.

    Features are scaled to [0, 1] by the training rows; ties go to the smaller C, then the larger gamma.
    """
    split = random_split(model_rows(spark, root), "patient_id", 0.2, SEED, exact=True)
    train = split.where(~F.col("is_test"))
    ends = fit_minmax(train, MODEL_FEATURES).first()
    scaled = split.select("patient_id", "chd", "is_test", *[
        F.coalesce(minmax_scale(c, F.lit(ends[f"{c}_min"]), F.lit(ends[f"{c}_max"])), F.lit(0.0)).alias(c) for c in MODEL_FEATURES]).persist()
    train, test = scaled.where(~F.col("is_test")), scaled.where("is_test")
    folded = stratified_folds(train, "patient_id", "chd", folds, SEED)
    accuracy, score = kernel_svm_grid(folded, MODEL_FEATURES, "chd", "fold", GRID_C, GRID_GAMMA, folds, SEED)
    best = max(accuracy, key=lambda s: (accuracy[s], -s[0], s[1]))
    sizes = train.count(), test.count()
    rows = [(*s, a, s == best, *sizes, score(test, *s) if s == best else None) for s, a in accuracy.items()]
    return spark.createDataFrame(rows, "c double, gamma double, cv_accuracy double, best boolean, train_rows long, test_rows long, "
                                       "test_accuracy double")


def _fit_mlp(train: DataFrame, max_iter: int = 300):
    data = train.withColumn("features", array_to_vector(F.array(*MODEL_FEATURES)))
    mlp = MultilayerPerceptronClassifier(layers=[len(MODEL_FEATURES), 16, 8, 2], maxIter=max_iter, seed=SEED,
                                         labelCol="chd", featuresCol="features")
    return mlp.fit(data)


# Optimiser iteration budgets tried; the network has no weight penalty, so the budget is what
# limits over-fitting and is chosen on a validation share of the training rows.
MLP_ITERATIONS = (25, 50, 100, 200)


def _accuracy(model, rows: DataFrame) -> float:
    scored = model.transform(rows.withColumn("features", array_to_vector(F.array(*MODEL_FEATURES))))
    v = scored.agg(F.avg((F.col("prediction") == F.col("chd")).cast("double"))).first()[0]
    return float(v) if v is not None else 0.0


def choose_mlp_iterations(train: DataFrame, budgets=MLP_ITERATIONS, validation_share: int = 25) -> int:
    """The iteration budget with the best accuracy on a seeded validation share of the
    training rows (smallest budget on ties); the test rows are not looked at."""
    flagged = train.withColumn("_val", (stable_hash(SEED + 1, "patient_id") % 100) < validation_share)
    fit_rows, val_rows = flagged.where(~F.col("_val")).cache(), flagged.where(F.col("_val")).cache()
    scores = [(_accuracy(_fit_mlp(fit_rows, b), val_rows), -b) for b in budgets]
    fit_rows.unpersist()
    val_rows.unpersist()
    return -max(scores)[1]


def patient_mlp(spark: SparkSession, root: str) -> DataFrame:
    """Dense network (hidden layers 16 and 8, two-class output) with hold-out accuracy."""
    train, test = _standardised_split(spark, root)
    model = _fit_mlp(train, choose_mlp_iterations(train))
    te = test.withColumn("features", array_to_vector(F.array(*MODEL_FEATURES)))
    acc = model.transform(te).agg(F.count(F.lit(1)).alias("test_rows"),
                                  F.avg((F.col("prediction") == F.col("chd")).cast("double")).alias("accuracy"))
    return acc.select(F.lit(train.count()).cast("bigint").alias("train_rows"), "test_rows", "accuracy")


def patient_mlp_loss(spark: SparkSession, root: str) -> DataFrame:
    """Training loss per optimiser iteration of the dense network, over the largest iteration
    budget the classifier may choose."""
    train, _ = _standardised_split(spark, root)
    hist = _fit_mlp(train, max(MLP_ITERATIONS)).summary().objectiveHistory
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(hist)], "epoch int, loss double")


def _rule_predictions(spark: SparkSession, root: str) -> DataFrame:
    return _patients(spark, root).where(F.col("chd").isNotNull()) \
        .select(F.col("chd").alias("actual"), famhist_flag().alias("predicted"))


def heart_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled confusion counts of heart disease against the family-history rule."""
    return confusion_long(_rule_predictions(spark, root), "actual", "predicted", [0, 1])


HEART_CONFUSION_MATRIX_SQL = """
WITH p AS (SELECT chd AS actual, CASE WHEN lower(trim(famhist)) = 'present' THEN 1 ELSE 0 END AS predicted
           FROM patients WHERE chd IS NOT NULL),
g AS (SELECT CAST(a AS BIGINT) AS actual, CAST(b AS INTEGER) AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(b))
SELECT g.actual, g.predicted, count(p.actual) AS n FROM g LEFT JOIN p USING (actual, predicted)
GROUP BY g.actual, g.predicted
"""


def heart_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1, support, macro and weighted means and accuracy of the rule."""
    return classification_report(spark, heart_confusion_matrix(spark, root), {0: "0", 1: "1"})


HEART_CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS ({HEART_CONFUSION_MATRIX_SQL}),
t AS (SELECT sum(n) AS total, sum(CASE WHEN actual = predicted THEN n ELSE 0 END) AS correct FROM cm),
c AS (
  SELECT CAST(k AS VARCHAR) AS label,
         (SELECT n FROM cm WHERE actual = k AND predicted = k) AS tp,
         (SELECT sum(n) FROM cm WHERE predicted = k) AS pp,
         (SELECT sum(n) FROM cm WHERE actual = k) AS ap
  FROM (VALUES (0), (1)) v(k)
),
m AS (SELECT label, CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision,
             CASE WHEN ap > 0 THEN tp / ap ELSE 0.0 END AS recall, ap AS support FROM c),
f AS (SELECT label, precision, recall,
             CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
             support FROM m)
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT CAST(total AS BIGINT) FROM t) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', correct / total, correct / total, correct / total, CAST(total AS BIGINT) FROM t
"""


def heart_log_loss(spark: SparkSession, root: str, eps: float = 1e-5) -> DataFrame:
    """Cross-entropy of per-age heart-disease rates used as probabilities (eps added)."""
    p = _patients(spark, root).where(F.col("chd").isNotNull())
    rates = p.groupBy("age").agg(F.avg(F.col("chd").cast("double")).alias("_p"))
    j = p.join(rates, on="age", how="left")  # one row per distinct age
    y, q = F.col("chd").cast("double"), F.col("_p")
    ll = y * F.log(q + eps) + (1 - y) * F.log(1 - q + eps)
    return j.agg(F.count(F.lit(1)).alias("n"), (-F.avg(ll)).alias("log_loss"))


HEART_LOG_LOSS_SQL = """
WITH p AS (SELECT * FROM patients WHERE chd IS NOT NULL),
r AS (SELECT age, avg(chd) AS q FROM p GROUP BY age)
SELECT count(*) AS n, -avg(chd * ln(q + 1e-5) + (1 - chd) * ln(1 - q + 1e-5)) AS log_loss
FROM p LEFT JOIN r ON p.age IS NOT DISTINCT FROM r.age
"""


def descent_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete labelled rows with the eight measures standardised (sample deviation)."""
    rows = model_rows(spark, root)
    p = {r["column_name"]: (r["mean"], r["sd"]) for r in fit_scaler(rows, MEASURES).collect()}
    return apply_scaler(rows, p, keep=["patient_id", "chd", "famhist"])


DESCENT_FEATURES = [*MEASURES, "famhist"]


def heart_logistic_descent(spark: SparkSession, root: str, lr: float = 0.01, epochs: int = 10) -> DataFrame:
    """Cost of full-batch logistic descent at every epoch (before the update)."""
    history, _ = logistic_descent(descent_rows(spark, root), DESCENT_FEATURES, "chd", lr, epochs)
    return spark.createDataFrame([(i + 1, float(c)) for i, c in enumerate(history)], "epoch int, cost double")


def heart_logistic_descent_weights(spark: SparkSession, root: str, lr: float = 0.01, epochs: int = 10) -> DataFrame:
    """Final descent weights per feature and the training accuracy at threshold 0.5."""
    rows = descent_rows(spark, root)
    _, w = logistic_descent(rows, DESCENT_FEATURES, "chd", lr, epochs)
    acc = rows.agg(F.avg(((probability(w, DESCENT_FEATURES, True) >= 0.5).cast("double") == F.col("chd"))
                         .cast("double"))).first()[0]
    return spark.createDataFrame([(t, float(v), float(acc)) for t, v in zip(["intercept", *DESCENT_FEATURES], w)],
                                 "term string, weight double, train_accuracy double")


def heart_link_comparison(spark: SparkSession, root: str, rate: float = 0.01, updates: int = 1000) -> DataFrame:
    """Cost and accuracy that gradient descent reaches with the sigmoid and with the tanh link."""
    rows = descent_rows(spark, root).fillna(0.0, DESCENT_FEATURES)
    links = {"sigmoid": sigmoid_link, "tanh": tanh_link}
    results = descend_by_link(rows, DESCENT_FEATURES, "chd", list(links.values()), rate, updates)
    return spark.createDataFrame([(link, *r) for link, r in zip(links, results)], "link string, cost double, accuracy double")


def _risk_frames(spark: SparkSession, root: str):
    p = _patients(spark, root).withColumn("famhist", famhist_flag())
    labelled = p.where(F.col("chd").isNotNull())
    means = labelled.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in MODEL_FEATURES]).first()
    filled = p.select("patient_id", "chd", *[F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c)
                                             for c in MODEL_FEATURES])
    lab = filled.where(F.col("chd").isNotNull()).withColumn("chd", F.col("chd").cast("double"))
    train, hold = _split(lab)
    asm = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features")
    n = train.count()
    model = LogisticRegression(regParam=1.0 / n, elasticNetParam=0.0, standardization=False, fitIntercept=True,
                               labelCol="chd", maxIter=200, tol=1e-10).fit(asm.transform(train))
    return filled, hold, asm, model


def heart_risk_model(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """L2 logistic classifier (C = 1) trained on 80% of labelled patients; predictions for the
    unlabelled ones, also written as headed CSV (patient_id, chd_pred)."""
    filled, _, asm, model = _risk_frames(spark, root)
    scored = model.transform(asm.transform(filled.where(F.col("chd").isNull())))
    out = scored.select("patient_id", (vector_to_array("probability")[1] >= 0.5).cast("int").alias("chd_pred"),
                        vector_to_array("probability")[1].alias("probability"))
    write_delimited(out.select("patient_id", "chd_pred"), output or scratch_path(spark, "exports"))
    return out


def heart_risk_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out classification report of the risk model."""
    _, hold, asm, model = _risk_frames(spark, root)
    pred = model.transform(asm.transform(hold)).select(F.col("chd").cast("bigint").alias("actual"),
                                                       F.col("prediction").cast("int").alias("predicted"))
    return classification_report(spark, confusion_long(pred, "actual", "predicted", [0, 1]), {0: "0", 1: "1"})


def patient_mode_impute(spark: SparkSession, root: str) -> DataFrame:
    """Missing type-A scores filled with the most common score at the same age (0 if none)."""
    out = impute_group_mode(_patients(spark, root), "age", "typea", 0)
    return out.select("patient_id", "typea", "filled")


PATIENT_MODE_IMPUTE_SQL = """
WITH c AS (SELECT age, typea, count(*) AS n FROM patients WHERE typea IS NOT NULL GROUP BY age, typea),
m AS (SELECT age, typea AS mode FROM (SELECT *, row_number() OVER (PARTITION BY age ORDER BY n DESC, typea) AS r FROM c) WHERE r = 1)
SELECT p.patient_id, coalesce(p.typea, m.mode, 0) AS typea, p.typea IS NULL AS filled
FROM patients p LEFT JOIN m ON p.age IS NOT DISTINCT FROM m.age
"""


def patient_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of every patient with means and sample deviations of labelled patients."""
    p = _patients(spark, root)
    params = fit_scaler(p.where(F.col("chd").isNotNull()), MEASURES)
    return apply_scaler(p, params, keep=["patient_id"])


def patient_scaler_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Fitted means and deviations saved as a parameter table and read back for reuse."""
    path = path or scratch_path(spark, "models")
    fit_scaler(_patients(spark, root).where(F.col("chd").isNotNull()), MEASURES).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


PATIENT_STANDARDIZE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in MEASURES
) + " FROM patients WHERE chd IS NOT NULL) SELECT patient_id, " + ", ".join(
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} END AS {c}" for c in MEASURES) + " FROM patients, s"


def _complete_measures(spark: SparkSession, root: str) -> DataFrame:
    cond = F.lit(True)
    for c in MEASURES:
        cond = cond & F.col(c).isNotNull()
    return _patients(spark, root).where(cond).select(F.array(*[F.col(c).cast("double") for c in MEASURES]).alias("x"))


def patient_feature_rank(spark: SparkSession, root: str, tol: float = 1e-9) -> DataFrame:
    """Numerical rank of the (uncentred) complete feature matrix from its singular values."""
    rows = _complete_measures(spark, root)
    n, sv = rows.count(), singular_values(rows, "x", len(MEASURES))
    rank = int(np.sum(sv > tol * sv.max()))
    return spark.createDataFrame([(n, len(MEASURES), rank, rank == len(MEASURES))],
                                 "n_rows bigint, n_cols int, rank int, independent boolean")


def _covariance(spark: SparkSession, root: str):
    n, s, g = gram_summary(_complete_measures(spark, root), "x", len(MEASURES))
    mean = s / n
    return (g - n * np.outer(mean, mean)) / (n - 1)


def patient_covariance_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Eigenvalues and unit eigenvectors of the sample covariance of the eight measures."""
    vals, vecs = leading_eigen(_covariance(spark, root), len(MEASURES))
    return components_frame(spark, vals, vecs, "eigenvalue", "column_name", MEASURES) \
        .select("component", "eigenvalue", "column_name", "loading")


def patient_covariance_inverse(spark: SparkSession, root: str, tol: float = 1e-12) -> DataFrame:
    """Rank and inverse of the covariance matrix; a singular matrix is refused."""
    cov = _covariance(spark, root)
    vals = np.linalg.eigvalsh(cov)
    rank = int(np.sum(vals > tol * max(vals.max(), 0.0)))
    if rank < len(MEASURES):
        raise ValueError(f"covariance matrix is singular (rank {rank}); no inverse")
    inv = np.linalg.inv(cov)
    return spark.createDataFrame([(a, b, float(inv[i, j])) for i, a in enumerate(MEASURES)
                                  for j, b in enumerate(MEASURES)], "col_a string, col_b string, value double")


def patient_covariance(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete sample covariance of every ordered pair of measures."""
    return covariance_pairs(_patients(spark, root), MEASURES)


PATIENT_COVARIANCE_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"covar_samp({a}, {b}) AS cov FROM patients" for a in MEASURES for b in MEASURES)


def patient_t_tests(spark: SparkSession, root: str) -> DataFrame:
    """Pooled two-sample t tests of five measures between patients with and without disease."""
    p = _patients(spark, root).where(F.col("chd").isNotNull())
    return t_tests(p, ["sbp", "tobacco", "ldl", "adiposity", "age"], "chd")


def patient_normality(spark: SparkSession, root: str) -> DataFrame:
    """D'Agostino-Pearson test of each measure."""
    return normality_k2(_patients(spark, root), MEASURES)


def patient_shapiro_wilk(spark: SparkSession, root: str) -> DataFrame:
    """Shapiro-Wilk test of systolic blood pressure per family-history group."""
    p = _patients(spark, root).withColumn("famhist", F.lower(F.trim("famhist")))
    return shapiro_wilk(p, "sbp", "famhist", "patient_id")


def patient_qq_points(spark: SparkSession, root: str) -> DataFrame:
    """Normal Q-Q points of systolic blood pressure."""
    return qq_points(_patients(spark, root), "sbp", "patient_id")


PAIR_COLUMNS = ["sbp", "ldl", "obesity", "age"]


def patient_pair_density(spark: SparkSession, root: str) -> DataFrame:
    """10 x 10 bin counts for each pair of sbp, ldl, obesity and age."""
    return pair_density(_patients(spark, root), PAIR_COLUMNS, 10)


def _bin_sql(c):
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN b.hi_{c} = b.lo_{c} THEN 1 ELSE "
            f"least(CAST(floor(({c} - b.lo_{c}) / ((b.hi_{c} - b.lo_{c}) / 10.0)) AS INTEGER) + 1, 10) END")


PATIENT_PAIR_DENSITY_SQL = "WITH b AS (SELECT " + ", ".join(
    f"CAST(min({c}) AS DOUBLE) AS lo_{c}, CAST(max({c}) AS DOUBLE) AS hi_{c}" for c in PAIR_COLUMNS
) + " FROM patients), x AS (SELECT " + ", ".join(f"{_bin_sql(c)} AS {c}" for c in PAIR_COLUMNS) + \
    " FROM patients, b) " + " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{c}' AS col_b, {a} AS bin_a, {c} AS bin_b, count(*) AS n FROM x "
        f"WHERE {a} IS NOT NULL AND {c} IS NOT NULL GROUP BY {a}, {c}"
        for i, a in enumerate(PAIR_COLUMNS) for c in PAIR_COLUMNS[i + 1:])


def famhist_chd_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each outcome within each family-history group and the riskiest group."""
    p = _patients(spark, root).where(F.col("chd").isNotNull() & F.col("famhist").isNotNull()) \
        .withColumn("famhist", F.lower(F.trim("famhist")))
    return group_shares(p, "famhist", "chd", 1).select("famhist", "chd", "n", "share", "is_top")


FAMHIST_CHD_SHARES_SQL = """
WITH p AS (SELECT lower(trim(famhist)) AS famhist, chd FROM patients WHERE chd IS NOT NULL AND famhist IS NOT NULL),
c AS (SELECT famhist, chd, count(*) AS n FROM p GROUP BY famhist, chd),
s AS (SELECT *, n * 1.0 / sum(n) OVER (PARTITION BY famhist) AS share FROM c),
t AS (SELECT famhist FROM s WHERE chd = 1 ORDER BY share DESC, famhist LIMIT 1)
SELECT s.famhist, s.chd, s.n, s.share, s.famhist IN (SELECT famhist FROM t) AS is_top FROM s
"""

AGE_BANDS = ([14, 30, 40, 50, 65], ["15-30", "31-40", "41-50", "51-65"])


def age_band_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of age bands against heart disease, all cells present."""
    p = _patients(spark, root).where(F.col("chd").isNotNull()) \
        .withColumn("age_band", bucketize("age", *AGE_BANDS))
    return crosstab(p, "age_band", "chd", AGE_BANDS[1], [0, 1]).select("age_band", F.col("chd").cast("bigint"), "n",
                                                                       "share")


AGE_BAND_CROSSTAB_SQL = """
WITH p AS (SELECT chd, CASE WHEN age > 14 AND age <= 30 THEN '15-30' WHEN age > 30 AND age <= 40 THEN '31-40'
                            WHEN age > 40 AND age <= 50 THEN '41-50' WHEN age > 50 AND age <= 65 THEN '51-65' END AS age_band
           FROM patients WHERE chd IS NOT NULL),
g AS (SELECT b AS age_band, CAST(c AS BIGINT) AS chd FROM (VALUES ('15-30'), ('31-40'), ('41-50'), ('51-65')) x(b),
      (VALUES (0), (1)) y(c))
SELECT g.age_band, g.chd, count(p.chd) AS n, count(p.chd) * 1.0 / (SELECT count(*) FROM p) AS share
FROM g LEFT JOIN p USING (age_band, chd) GROUP BY g.age_band, g.chd
"""
