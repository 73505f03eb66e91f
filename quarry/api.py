"""The operator surface under the names users call, each a DataFrame-in, DataFrame-out step.

Most are compositions of the building blocks in :mod:`quarry.operators`,
:mod:`quarry.functions`, :mod:`quarry.sources` and :mod:`quarry.streaming`; fitted models
return MLlib models or small parameter tables. Every data pass runs on Spark; the driver
only sees parameters and d x d summaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, \
    MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GeneralizedLinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.cards import canonical_pairs
from quarry.functions.dates import calendar_columns, parse_date
from quarry.functions.units import token_at
from quarry.functions.vectors import denormalize_pixels, normalize_pixels
from quarry.operators.classification import confusion_long, gaussian_nb_fit, gaussian_nb_score, logistic_descent, \
    logistic_irls, logit_summary_rows, random_fourier_features
from quarry.operators.clustering import assign_clusters, farthest_first, kmeans_fit
from quarry.operators.features import apply_scaler, fit_scaler, one_hot_long, polynomial_terms, stable_hash, \
    stratified_folds
from quarry.operators.graph import edges_from_sentences, two_hop
from quarry.operators.linalg import covariance_from_gram, gram_summary, leading_eigen, project_rows, singular_values
from quarry.operators.neighbors import knn_join, majority_vote
from quarry.operators.ordering import sliding_sequences, with_global_index
from quarry.operators.regression import gradient_descent_history, lasso, linear_prediction, moments, ols, \
    standardized_gram
from quarry.operators.stats import correlation_pairs, covariance_pairs, t_tests
from quarry.operators.text import encode_tokens, english_stop_words, fit_naive_bayes, score_naive_bayes, term_counts
from quarry.functions.text import word_terms
from quarry.sources.files import read_matrix
from quarry.streaming.lines import file_line_stream, rounded_numbers, socket_line_stream, stream_batch_sums

# ---------------------------------------------------------------------------------------------
# Sources and sinks


def write_csv(df: DataFrame, path: str, id_col: str | None = None) -> None:
    """Write a table (or predictions) as CSV with a header; ``id_col`` is written first."""
    cols = ([id_col] if id_col else []) + [c for c in df.columns if c != id_col]
    df.select(*cols).write.mode("overwrite").option("header", True).csv(path)


def save_model(model, path: str):
    """Persist a fitted MLlib model or pipeline (or a parameter DataFrame) and load it back."""
    if isinstance(model, DataFrame):
        model.write.mode("overwrite").parquet(path)
        return model.sparkSession.read.parquet(path)
    model.write().overwrite().save(path)
    return type(model).load(path)


# ---------------------------------------------------------------------------------------------
# Column functions


def split_fields(df: DataFrame, col: str, positions: dict[str, int], sep: str = " ") -> DataFrame:
    """Tokens at zero-based positions as new columns; an absent token is null."""
    return df.withColumns({name: token_at(col, pos, sep) for name, pos in positions.items()})


def calendar_features(df: DataFrame, col: str, fmt: str, out: str = "parsed_date") -> DataFrame:
    """Parse ``col`` with ``fmt`` and add year, quarter, month, month name, ISO week, day name
    and season columns."""
    parsed = df.withColumn(out, parse_date(col, fmt))
    return parsed.withColumns(calendar_columns(F.col(out)))


def canonicalize_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Order-independent (first, second) pairs: sorted by the packed integer of their digits."""
    ordered = canonical_pairs(list(pairs))
    cols = {}
    for (a, b), (first, second) in zip(pairs, ordered):
        cols[a], cols[b] = first, second
    return df.withColumns(cols)


def normalize_array(df: DataFrame, col: str, mean: Sequence[float], std: Sequence[float], channels: int = 1,
                    scale: float = 255.0, inverse: bool = False) -> DataFrame:
    """Pixel arrays scaled by ``scale`` and normalised per channel, or (``inverse``) mapped
    back from normalised values and clamped to [0, 1]."""
    if inverse:
        return df.withColumn(col, denormalize_pixels(col, channels, list(mean), list(std)))
    return df.withColumn(col, normalize_pixels(col, channels, list(mean), list(std), scale))


# ---------------------------------------------------------------------------------------------
# Duplicates, statistics and imputation


def dedupe_unordered(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows that hold the same pairs in another order count as one; other columns stay part
    of the key."""
    return canonicalize_pairs(df, pairs).dropDuplicates()


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are present."""
    return correlation_pairs(df, cols, ordered=True)


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample covariance of every ordered pair, diagonal included."""
    return covariance_pairs(df, cols)


def t_test(df: DataFrame, cols: Sequence[str], group: str, alpha: float = 0.05, positive=1,
           negative=0) -> DataFrame:
    """Two-sample pooled Student t tests, with ``reject`` at ``alpha``."""
    return t_tests(df, cols, group, positive, negative).withColumn("reject", F.col("p_value") < F.lit(alpha))


def impute_global(df: DataFrame, cols: Sequence[str], strategy: str = "mean", value=None,
                  flag: bool = False) -> DataFrame:
    """Fill nulls with a constant, the column mean or the column mode (smallest on ties)."""
    if strategy == "constant":
        fills = {c: value for c in cols}
    elif strategy == "mean":
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
        fills = {c: row[c] for c in cols}
    elif strategy == "mode":
        row = df.agg(*[F.mode(c, deterministic=True).alias(c) for c in cols]).first()
        fills = {c: row[c] for c in cols}
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    out = df.withColumns({f"{c}_filled": F.col(c).isNull() for c in cols}) if flag else df
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(fills[c]).cast(df.schema[c].dataType)) for c in cols})


# ---------------------------------------------------------------------------------------------
# Features


def standardize(df: DataFrame, cols: Sequence[str], ddof: int = 1, fit_on: DataFrame | None = None,
                keep: Sequence[str] = ()) -> DataFrame:
    """Z-scores with the mean and deviation (divisor n - ddof) of ``fit_on`` (default: df)."""
    params = fit_scaler(fit_on if fit_on is not None else df, cols, ddof)
    others = [c for c in df.columns if c not in cols and c not in keep]
    return apply_scaler(df, params, keep=[*keep, *others])


def one_hot(df: DataFrame, key: str, cols: Sequence[str], drop_first: bool = False) -> DataFrame:
    """Indicator columns for the sorted levels of each column, one row per ``key``."""
    long = one_hot_long(df, key, cols, drop_first)
    return long.groupBy(key).pivot("feature").agg(F.first("value")).fillna(0)


def multi_hot_top(df: DataFrame, key: str, col: str, sep: str = ",", k: int = 15) -> DataFrame:
    """Counts of the ``k`` most frequent (trimmed) tags of a separated list, one row per key."""
    tags = df.select(key, F.explode(F.split(col, sep)).alias("_t")).select(key, F.trim("_t").alias("tag")) \
        .where(F.col("tag") != "")
    top = [r["tag"] for r in tags.groupBy("tag").count().orderBy(F.desc("count"), "tag").limit(k).collect()]
    counts = tags.where(F.col("tag").isin(*top)).groupBy(key).pivot("tag", top).count()
    return df.select(key).distinct().join(counts, on=key, how="left").fillna(0)


def polynomial_features(df: DataFrame, cols: Sequence[str], degree: int = 2) -> DataFrame:
    """All monomials of ``cols`` up to ``degree`` with a constant term, as named columns."""
    return df.withColumns({name: expr for name, expr in polynomial_terms(cols, degree)})


# ---------------------------------------------------------------------------------------------
# Linear algebra


def _vector_summary(df: DataFrame, cols: Sequence[str]):
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    complete = df.na.drop(subset=list(cols)).select(arr.alias("_x"))
    return gram_summary(complete, "_x", len(cols))


def feature_rank(df: DataFrame, cols: Sequence[str], tol: float = 1e-9) -> DataFrame:
    """Numerical rank of the tall matrix of ``cols`` (complete rows) from its singular values,
    and whether the columns are linearly independent."""
    rows = df.na.drop(subset=list(cols)).select(F.array(*[F.col(c).cast("double") for c in cols]).alias("_x"))
    n, s = rows.count(), singular_values(rows, "_x", len(cols))
    rank = int((s > tol * s.max()).sum())
    return df.sparkSession.createDataFrame([(n, len(cols), rank, rank == len(cols))],
                                           "n_rows bigint, n_cols int, rank int, independent boolean")


def covariance_spectrum(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Eigenvalues and unit eigenvectors of the sample covariance of complete rows."""
    n, s, g = _vector_summary(df, cols)
    vals, vecs = leading_eigen(covariance_from_gram(n, s, g), len(cols))
    rows = [(c + 1, float(vals[c]), cols[d], float(vecs[d, c])) for c in range(len(cols)) for d in range(len(cols))]
    return df.sparkSession.createDataFrame(rows, "component int, eigenvalue double, column_name string, loading double")


def truncated_svd(df: DataFrame, col: str, k: int) -> DataFrame:
    """Leading ``k`` singular values and right singular vectors of the rows of array ``col``."""
    dim = len(df.select(col).where(F.col(col).isNotNull()).first()[0])
    n, _, g = gram_summary(df.where(F.col(col).isNotNull()), col, dim)
    vals, vecs = leading_eigen(g, k)
    rows = [(c + 1, float(math.sqrt(max(vals[c], 0.0))), d, float(vecs[d, c])) for c in range(k) for d in range(dim)]
    return df.sparkSession.createDataFrame(rows, "component int, singular_value double, dim int, loading double")


def pca(df: DataFrame, key: str, col: str, k: int) -> tuple[DataFrame, DataFrame]:
    """Centred principal components with absolute explained variance, and projected rows."""
    rows = df.where(F.col(col).isNotNull())
    dim = len(rows.select(col).first()[0])
    n, s, g = gram_summary(rows, col, dim)
    vals, vecs = leading_eigen(covariance_from_gram(n, s, g), k)
    comps = [(c + 1, float(vals[c]), d, float(vecs[d, c])) for c in range(k) for d in range(dim)]
    table = df.sparkSession.createDataFrame(comps, "component int, explained_variance double, dim int, loading double")
    return table, project_rows(rows, key, col, vecs, center=s / n)


# ---------------------------------------------------------------------------------------------
# Graphs


def build_graph(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Vertices and both-direction edges from "A and B are REL since YEAR" lines."""
    edges = edges_from_sentences(lines, value)
    vertices = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    return vertices, edges


def friends_of_friends(edges: DataFrame, exclude_direct: bool = False) -> DataFrame:
    """Distinct (person, candidate, year of the second edge) two hops away."""
    out = two_hop(edges, carry="year")
    if exclude_direct:
        direct = edges.select(F.col("src").alias("person"), F.col("dst").alias("candidate"))
        out = out.join(direct, on=["person", "candidate"], how="left_anti")
    return out


# ---------------------------------------------------------------------------------------------
# Regression


def _terms(spark: SparkSession, names, coefs, r2=None) -> DataFrame:
    return spark.createDataFrame([(n, float(c), None if r2 is None else float(r2)) for n, c in zip(names, coefs)],
                                 "term string, coefficient double, r2 double")


def linear_regression(df: DataFrame, features: Sequence[str], label: str, intercept: bool = True) -> DataFrame:
    """Least squares coefficients (and R-squared) from one pass of sufficient statistics."""
    spark = df.sparkSession
    if intercept:
        b0, beta, r2 = ols(moments(df, [*features, label]))
        return _terms(spark, ["intercept", *features], [b0, *beta], r2)
    cols = [F.col(c).cast("double") for c in [*features, label]]
    base = df.select(*[c.alias(f"_c{i}") for i, c in enumerate(cols)]).na.drop()
    d = len(features)
    row = base.agg(*[F.sum(F.col(f"_c{i}") * F.col(f"_c{j}")).alias(f"p{i}_{j}")
                     for i in range(d + 1) for j in range(i, d + 1)]).first()
    m = np.zeros((d + 1, d + 1))
    for i in range(d + 1):
        for j in range(i, d + 1):
            m[i, j] = m[j, i] = row[f"p{i}_{j}"] or 0.0
    beta = np.linalg.solve(m[:d, :d], m[:d, d])
    r2 = 1 - (m[d, d] - beta @ m[:d, d]) / m[d, d] if m[d, d] else None
    return _terms(spark, list(features), list(beta), r2)


def polynomial_regression(df: DataFrame, features: Sequence[str], label: str, degree: int = 2) -> DataFrame:
    """Least squares on all monomials of ``features`` up to ``degree``."""
    terms = polynomial_terms(features, degree)[1:]
    m = moments(df, [e for _, e in terms] + [F.col(label)], [n for n, _ in terms] + [label])
    b0, beta, r2 = ols(m)
    return _terms(df.sparkSession, ["1", *[n for n, _ in terms]], [b0, *beta], r2)


def ridge_regression(df: DataFrame, features: Sequence[str], label: str, alpha: float = 10.0) -> DataFrame:
    """Minimise RSS + alpha * sum(w^2); the intercept is not penalised."""
    b0, beta, r2 = ols(moments(df, [*features, label]), ridge=alpha)
    return _terms(df.sparkSession, ["intercept", *features], [b0, *beta], r2)


def lasso_regression(df: DataFrame, features: Sequence[str], label: str, alpha: float = 0.3) -> DataFrame:
    """Minimise RSS / (2n) + alpha * sum |w| by coordinate descent on the Gram summary."""
    b0, beta = lasso(moments(df, [*features, label]), alpha)
    return _terms(df.sparkSession, ["intercept", *features], [b0, *beta])


def gaussian_glm(df: DataFrame, features: Sequence[str], label: str, reg: float = 1e-4):
    """Lightly L2-regularised Gaussian GLM (MLlib)."""
    asm = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
    glm = GeneralizedLinearRegression(family="gaussian", link="identity", regParam=reg, labelCol=label)
    return Pipeline(stages=[asm, glm]).fit(df)


def linear_gd(df: DataFrame, features: Sequence[str], label: str, lr: float = 0.1, epochs: int = 10) -> DataFrame:
    """Full-batch descent on standardised features from w = 0; RMSE before each update."""
    m = moments(df, [*features, label])
    xtx, xty, yty, _ = standardized_gram(m)
    history, _ = gradient_descent_history(xtx, xty, yty, m.n, lr, epochs)
    return df.sparkSession.createDataFrame([(i + 1, h) for i, h in enumerate(history)], "epoch int, rmse double")


def linear_minibatch_gd(df: DataFrame, key: str, features: Sequence[str], label: str, lr: float = 0.05,
                        fraction: float = 0.1, seed: int = 42, steps: int = 20) -> DataFrame:
    """Steps on seeded hash samples of about ``fraction`` of the rows, capped at ``steps``;
    the sample RMSE is logged before each update."""
    rows = df.select(key, *features, label).na.drop().cache()
    w = np.zeros(len(features) + 1)
    log = []
    for step in range(1, steps + 1):
        pick = (stable_hash(seed + step, key) % 1_000_000) < int(fraction * 1_000_000)
        err = linear_prediction(w[0], w[1:], features) - F.col(label)
        g = rows.where(pick).agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                                 F.avg(err).alias("g0"),
                                 *[F.avg(err * F.col(c)).alias(f"g{i + 1}") for i, c in enumerate(features)]).first()
        if not g["n"]:
            log.append((step, 0, None))
            continue
        log.append((step, int(g["n"]), math.sqrt(g["mse"])))
        w = w - lr * 2.0 * np.array([g[f"g{j}"] for j in range(len(features) + 1)])
    rows.unpersist()
    return df.sparkSession.createDataFrame(log, "step int, rows bigint, rmse double")


def tree_regressor(df: DataFrame, features: Sequence[str], label: str, depth: int = 5):
    """Regression tree (MLlib) on the assembled features."""
    asm = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
    return Pipeline(stages=[asm, DecisionTreeRegressor(maxDepth=depth, labelCol=label)]).fit(df)


# ---------------------------------------------------------------------------------------------
# Classification


def logistic_regression(df: DataFrame, features: Sequence[str], label: str, c: float = 1.0):
    """L2-regularised logistic classifier with an intercept: regParam = 1 / (C * n)."""
    n = df.count()
    asm = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
    lr = LogisticRegression(regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0, standardization=False,
                            labelCol=label, maxIter=200)
    return Pipeline(stages=[asm, lr]).fit(df)


def logit_summary(df: DataFrame, features: Sequence[str], label: str, intercept: bool = False) -> DataFrame:
    """Unpenalised logit with standard errors, z-scores and two-sided p-values."""
    w, cov, ok = logistic_irls(df, list(features), label, intercept=intercept)
    terms = (["intercept"] if intercept else []) + list(features)
    return df.sparkSession.createDataFrame(logit_summary_rows(terms, w, cov, ok),
                                           "term string, coefficient double, std_error double, z double, p_value double")


def logistic_gd(df: DataFrame, features: Sequence[str], label: str, lr: float = 0.01, epochs: int = 10,
                intercept: bool = True) -> DataFrame:
    """Full-batch logistic descent from zero; the cost is logged before each update."""
    history, _ = logistic_descent(df, list(features), label, lr, epochs, intercept)
    return df.sparkSession.createDataFrame([(i + 1, float(h)) for i, h in enumerate(history)], "epoch int, cost double")


def gaussian_nb(train: DataFrame, test: DataFrame, features: Sequence[str], label: str, key: str) -> DataFrame:
    """Gaussian naive Bayes with sample deviations: the class of largest log prior plus
    log densities (smallest class on ties) for every test row."""
    params = gaussian_nb_fit(train, features, label)
    classes = sorted(params)
    best = F.greatest(*[F.struct(gaussian_nb_score(params, c, features).alias("s"), F.lit(-i).alias("neg"))
                        for i, c in enumerate(classes)]) if len(classes) > 1 else \
        F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("neg"))
    return test.select(key, F.get(F.array(*[F.lit(c) for c in classes]), -best["neg"]).alias("prediction"))


def knn_classify(train: DataFrame, key: str, vec: str, label: str, k: int = 5) -> DataFrame:
    """Leave-one-out majority vote of the ``k`` nearest rows (smallest label on ties)."""
    neighbours = knn_join(train, key, vec, k)
    return majority_vote(neighbours, train, key, label, k)


def kmeans(df: DataFrame, key: str, col: str, init: np.ndarray, max_iter: int = 100) -> DataFrame:
    """Lloyd's k-means from given centres until no centre moves; (key, cluster)."""
    rows = df.where(F.col(col).isNotNull()).select(key, F.col(col).cast("array<double>").alias(col)).cache()
    centres, _, _, _ = kmeans_fit(rows, col, init, max_iter)
    return assign_clusters(rows, key, col, centres)


def farthest_first_seeds(df: DataFrame, key: str, col: str, k: int) -> DataFrame:
    """Farthest-first seeds from the smallest key: (step, key, min_distance)."""
    seeds = farthest_first(df.select(key, F.col(col).cast("array<double>").alias(col)), key, col, k)
    return df.sparkSession.createDataFrame([(int(s), int(i), float(d)) for s, i, d in seeds],
                                           f"step int, {key} bigint, min_distance double")


def tree_classifier(df: DataFrame, features: Sequence[str], label: str, impurity: str = "gini", depth: int = 5):
    """Decision tree classifier by Gini or entropy (MLlib)."""
    asm = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
    return Pipeline(stages=[asm, DecisionTreeClassifier(impurity=impurity, maxDepth=depth, labelCol=label)]).fit(df)


def random_forest(train: DataFrame, test: DataFrame, features: Sequence[str], label: str, trees: int = 10,
                  seed: int = 42) -> DataFrame:
    """Assemble, index the label, fit a forest and report test accuracy and error."""
    stages = [VectorAssembler(inputCols=list(features), outputCol="features"),
              StringIndexer(inputCol=label, outputCol="_y", handleInvalid="keep"),
              RandomForestClassifier(numTrees=trees, labelCol="_y", seed=seed)]
    scored = Pipeline(stages=stages).fit(train).transform(test)
    acc = MulticlassClassificationEvaluator(labelCol="_y", metricName="accuracy").evaluate(scored)
    return train.sparkSession.createDataFrame([(float(acc), 1.0 - float(acc))], "accuracy double, test_error double")


def svm_classifier(df: DataFrame, features: Sequence[str], label: str, c: float = 1.0, gamma: float = 0.1,
                   n_features: int = 200, seed: int = 42):
    """RBF SVM approximated by random Fourier features and a linear SVM; returns the fitted
    linear model and a function adding its ``prediction`` to any frame with ``features``."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(len(features), n_features))
    b = rng.uniform(0.0, 2.0 * math.pi, size=n_features)

    def transform(frame: DataFrame) -> DataFrame:
        x = F.array(*[F.col(f).cast("double") for f in features])
        return frame.withColumn("features", array_to_vector(random_fourier_features(x, w, b)))

    data = transform(df).cache()
    model = LinearSVC(regParam=1.0 / (c * max(data.count(), 1)), labelCol=label, maxIter=100,
                      standardization=False).fit(data)
    return model, lambda frame: model.transform(transform(frame))


def mlp_classifier(df: DataFrame, col: str, label: str, layers: Sequence[int], max_iter: int = 100, seed: int = 42):
    """Dense classifier (MLlib multilayer perceptron) on an array feature column."""
    data = df.withColumn("features", array_to_vector(F.col(col).cast("array<double>")))
    return MultilayerPerceptronClassifier(layers=list(layers), maxIter=max_iter, seed=seed, labelCol=label).fit(data)


# ---------------------------------------------------------------------------------------------
# Forecasting and recommendation


def forecast_next(df: DataFrame, key: Sequence[str], order: str, col: str, length: int,
                  fraction: float = 0.8) -> DataFrame:
    """One-step linear autoregression per series on the previous ``length`` values:
    windows from a bounded window frame, time split, one least-squares fit over all series'
    training windows (from one aggregate), and test RMSE per series."""
    seq = sliding_sequences(df.where(F.col(col).isNotNull()), list(key), order, col, length)
    w = F.row_number().over(Window.partitionBy(*key).orderBy(order))
    n = F.count(F.lit(1)).over(Window.partitionBy(*key))
    seq = seq.withColumn("_train", w <= F.floor(F.lit(fraction) * n))
    lags = [F.get("history", i).alias(f"_l{i}") for i in range(length)]
    flat = seq.select(*key, "_train", col, *lags)
    names = [f"_l{i}" for i in range(length)]
    b0, beta, _ = ols(moments(flat.where("_train"), [*names, col]), ridge=1e-9)
    pred = linear_prediction(b0, beta, names)
    err = pred - F.col(col)
    return flat.where(~F.col("_train")).groupBy(*key).agg(F.count(F.lit(1)).alias("test_rows"),
                                                          F.sqrt(F.avg(err * err)).alias("test_rmse"))


def rating_model(ratings: DataFrame, user: str, item: str, rating: str, rank: int = 8, seed: int = 42):
    """Matrix factorisation of ratings with dense user and item indexes (MLlib ALS)."""
    from pyspark.ml.recommendation import ALS
    from quarry.operators.features import label_encode
    users = label_encode(ratings, user, name="_u").select(user, F.col("_u").cast("int").alias("_u"))
    items = label_encode(ratings, item, name="_i").select(item, F.col("_i").cast("int").alias("_i"))
    data = ratings.join(users, on=user).join(items, on=item)
    model = ALS(rank=rank, userCol="_u", itemCol="_i", ratingCol=rating, seed=seed, coldStartStrategy="drop").fit(data)
    return model, users, items


def recommend_top_n(model, users: DataFrame, items: DataFrame, user: str, item: str, n: int = 10) -> DataFrame:
    """The ``n`` best-scored items per user of a fitted factor model (rated items included)."""
    recs = model.recommendForAllUsers(n).select(F.col("_u"), F.posexplode("recommendations").alias("_r", "_x"))
    return (recs.join(users, on="_u").join(items, recs["_x._i"] == items["_i"])
            .select(user, (F.col("_r") + 1).cast("int").alias("rank"), item, F.col("_x.rating").alias("predicted")))


# ---------------------------------------------------------------------------------------------
# Evaluation


def confusion_matrix(df: DataFrame, label: str, pred: str, classes: Sequence) -> DataFrame:
    """Zero-filled counts for every (actual, predicted) pair of ``classes``."""
    return confusion_long(df, label, pred, classes)


def log_loss(df: DataFrame, label: str, prob: str, eps: float = 1e-5) -> DataFrame:
    """Binary cross-entropy with ``eps`` added inside each logarithm."""
    y, p = F.col(label).cast("double"), F.col(prob).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"),
                  (-F.avg(y * F.log(p + eps) + (1 - y) * F.log(1 - p + eps))).alias("log_loss"))


def cross_validate(df: DataFrame, key: str, label: str, fit_and_score, folds: int = 5, seed: int = 42) -> DataFrame:
    """Accuracy per label-stratified fold: ``fit_and_score(train, held)`` returns the held
    rows with ``prediction``."""
    folded = stratified_folds(df, key, label, folds, seed).cache()
    rows = []
    for f in range(1, folds + 1):
        scored = fit_and_score(folded.where(F.col("fold") != f), folded.where(F.col("fold") == f))
        r = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("acc")).first()
        rows.append((f, int(r["n"]), float(r["acc"] or 0.0)))
    folded.unpersist()
    return df.sparkSession.createDataFrame(rows, "fold int, rows bigint, accuracy double")


def grid_search(df: DataFrame, estimator, grid: dict, evaluator, fold_col: str | None = None, folds: int = 3):
    """Score every setting of ``grid`` ({param: values}) by cross-validation and refit the
    best on all rows (MLlib ``CrossValidator``)."""
    builder = ParamGridBuilder()
    for param, values in grid.items():
        builder = builder.addGrid(param, list(values))
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=builder.build(), evaluator=evaluator,
                        numFolds=folds, foldCol=fold_col or "")
    return cv.fit(df)


# ---------------------------------------------------------------------------------------------
# Text and streams


def count_vectorize(df: DataFrame, key: str, text: str, fit_on: DataFrame | None = None,
                    stop_words: Sequence[str] | None = None) -> DataFrame:
    """Counts of lower-cased terms of two or more word characters, stop words removed, for
    the vocabulary of ``fit_on`` (default: df)."""
    stops = english_stop_words() if stop_words is None else list(stop_words)
    counts = term_counts(df, key, word_terms(text), stops)
    vocab = term_counts(fit_on if fit_on is not None else df, key, word_terms(text), stops).select("term").distinct()
    return counts.join(vocab, on="term", how="left_semi")


def text_naive_bayes(train: DataFrame, test: DataFrame, key: str, text: str, label: str,
                     alpha: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes on term counts with add-alpha smoothing and unsmoothed priors."""
    stops = english_stop_words()
    table, priors = fit_naive_bayes(term_counts(train, key, word_terms(text), stops), train, key, label, alpha)
    return score_naive_bayes(term_counts(test, key, word_terms(text), stops), test, key, table, priors, alpha)


def embed_documents(docs: DataFrame, key: str, tokens: str, size: int = 50, seed: int = 42) -> DataFrame:
    """Mean of each document's token vectors, the vectors fitted by Word2Vec on ``docs``."""
    model = Word2Vec(vectorSize=size, minCount=1, seed=seed, inputCol=tokens, outputCol="_vec").fit(docs)
    return model.transform(docs).select(key, vector_to_array("_vec").alias("embedding"))


def encode_documents(docs: DataFrame, key: str, tokens: Column, vocabulary: DataFrame) -> DataFrame:
    """Token ids in token order (unknown tokens are 0)."""
    return encode_tokens(docs, key, tokens, vocabulary)


def read_line_stream(spark: SparkSession, source: str, options: dict | None = None) -> DataFrame:
    """Unbounded lines: ``socket`` (options host, port) or a folder of files (options
    schema, glob)."""
    options = dict(options or {})
    if source == "socket":
        return socket_line_stream(spark, options["host"], int(options["port"]), options.get("with_time", True))
    return file_line_stream(spark, source, options["schema"], options.get("glob", "*"),
                            options.get("files_per_batch"), options.get("format", "parquet"))


def stream_numbers(lines: DataFrame, value: str = "value") -> DataFrame:
    """Numbers split on spaces and commas, parsed and rounded half to even."""
    return rounded_numbers(lines, value)


def stream_batch_sum(numbers: DataFrame, sink: str, checkpoint: str):
    """Sum of the rounded values of each non-empty micro-batch, under its batch id."""
    return stream_batch_sums(numbers, sink, checkpoint)


__all__ = [name for name in dir() if not name.startswith("_") and callable(globals()[name])
           and getattr(globals()[name], "__module__", "") == __name__]
