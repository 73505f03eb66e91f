"""Embedding vectors: neighbours, clustering, similarity, decompositions and array transforms.

Input table ``embeddings``: vec_id, a float array and an optional integer label. Usable rows
have exactly ``DIM`` elements, none null or NaN; vectors are compared as doubles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.vectors import cosine, decode_scores, denormalize_pixels, normalize_pixels, \
    vector_measures
from quarry.operators.clustering import assign_clusters, farthest_first, kmeans_fit
from quarry.operators.linalg import array_to_cells, components_frame, covariance_from_gram, gram_summary, \
    leading_eigen, matmul, project_rows, transpose
from quarry.operators.neighbors import knn_join, majority_vote, cosine_pairs_within
from quarry.operators.ordering import with_global_index
from quarry.session import read_table

DIM = 64


def usable(spark: SparkSession, root: str, labelled: bool = False, as_stored: bool = False) -> DataFrame:
    """Rows whose embedding has ``DIM`` non-null, non-NaN elements, as array<double> or ``as_stored``."""
    e = read_table(spark, root, "embeddings")
    ok = (F.col("embedding").isNotNull() & (F.size("embedding") == DIM)
          & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)))
    vector = F.col("embedding") if as_stored else F.col("embedding").cast("array<double>").alias("embedding")
    out = e.where(ok).select("vec_id", vector, "label")
    return out.where(F.col("label").isNotNull()) if labelled else out


_USABLE_SQL = ("SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e, label FROM embeddings "
               "WHERE embedding IS NOT NULL AND len(embedding) = 64 "
               "AND NOT list_bool_or(list_transform(embedding, lambda x:x IS NULL OR isnan(x)))")


def embedding_knn_join(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five nearest other embeddings of every embedding (Euclidean, ties by id)."""
    return knn_join(usable(spark, root, as_stored=True), "vec_id", "embedding", k)


EMBEDDING_KNN_JOIN_SQL = f"""
WITH u AS ({_USABLE_SQL}),
d AS (SELECT a.vec_id, b.vec_id AS neighbor_id,
             sqrt(list_sum(list_transform(list_zip(a.e, b.e), lambda p:(p[1] - p[2]) * (p[1] - p[2])))) AS distance
      FROM u a JOIN u b ON a.vec_id <> b.vec_id),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbor_id) AS rank FROM d)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM r WHERE rank <= 5
"""


def _neighbours(spark: SparkSession, root: str, k: int) -> tuple[DataFrame, DataFrame]:
    rows = usable(spark, root, labelled=True, as_stored=True).cache()
    return rows, knn_join(rows, "vec_id", "embedding", k).cache()


def embedding_knn_classify(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Leave-one-out majority vote of the k nearest labelled neighbours (smallest label on ties)."""
    rows, nn = _neighbours(spark, root, k)
    pred = majority_vote(nn, rows, "vec_id", "label", k)
    return pred.join(rows.select("vec_id", "label"), on="vec_id") \
        .select("vec_id", "predicted", (F.col("predicted") == F.col("label")).alias("correct"))


EMBEDDING_KNN_CLASSIFY_SQL = f"""
WITH u AS ({_USABLE_SQL} AND label IS NOT NULL),
d AS (SELECT a.vec_id, b.label AS nlabel,
             row_number() OVER (PARTITION BY a.vec_id ORDER BY
               sqrt(list_sum(list_transform(list_zip(a.e, b.e), lambda p:(p[1] - p[2]) * (p[1] - p[2])))), b.vec_id) AS rank
      FROM u a JOIN u b ON a.vec_id <> b.vec_id),
v AS (SELECT vec_id, nlabel, count(*) AS votes FROM d WHERE rank <= 5 GROUP BY vec_id, nlabel),
b AS (SELECT vec_id, nlabel, row_number() OVER (PARTITION BY vec_id ORDER BY votes DESC, nlabel) AS r FROM v)
SELECT b.vec_id, CAST(b.nlabel AS INTEGER) AS predicted, b.nlabel = u.label AS correct
FROM b JOIN u USING (vec_id) WHERE r = 1
"""


def knn_k_sweep(spark: SparkSession, root: str, k_max: int = 15) -> DataFrame:
    """Leave-one-out accuracy for every odd k up to ``k_max`` from one neighbour search at
    ``k_max``; ``is_best`` marks the smallest k with the highest accuracy.

    Every neighbour row is expanded to the odd k it counts for, so the votes of all k come
    from one grouped aggregate; only the one-row-per-k result is ranked.
    """
    rows, nn = _neighbours(spark, root, k_max)
    labels = rows.select(F.col("vec_id").alias("neighbor_id"), F.col("label").alias("_nl"))
    ks = F.array(*[F.lit(k) for k in range(1, k_max + 1, 2)])
    votes = (nn.join(labels, on="neighbor_id")
             .select("vec_id", "_nl", F.explode(F.filter(ks, lambda k: k >= F.col("rank"))).alias("k"))
             .groupBy("k", "vec_id", "_nl").agg(F.count(F.lit(1)).alias("_v")))
    best = votes.groupBy("k", "vec_id").agg(F.max(F.struct("_v", (-F.col("_nl")).alias("_neg"))).alias("_b"))
    truth = rows.select("vec_id", F.col("label").alias("_true"))
    acc = (best.join(truth, on="vec_id")
           .groupBy("k").agg(F.avg((-F.col("_b._neg") == F.col("_true")).cast("double")).alias("accuracy")))
    # One row per k: a window over this tiny table picks the best.
    top = F.first("k").over(Window.orderBy(F.col("accuracy").desc(), F.col("k").asc())
                            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return acc.select(F.col("k").cast("int").alias("k"), "accuracy", (F.col("k") == top).alias("is_best"))


KNN_K_SWEEP_SQL = f"""
WITH u AS ({_USABLE_SQL} AND label IS NOT NULL),
d AS (SELECT a.vec_id, b.label AS nlabel,
             row_number() OVER (PARTITION BY a.vec_id ORDER BY
               sqrt(list_sum(list_transform(list_zip(a.e, b.e), lambda p:(p[1] - p[2]) * (p[1] - p[2])))), b.vec_id) AS rank
      FROM u a JOIN u b ON a.vec_id <> b.vec_id),
ks AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, 16, 2)),
v AS (SELECT ks.k, vec_id, nlabel, count(*) AS votes FROM d JOIN ks ON d.rank <= ks.k GROUP BY ks.k, vec_id, nlabel),
b AS (SELECT k, vec_id, nlabel, row_number() OVER (PARTITION BY k, vec_id ORDER BY votes DESC, nlabel) AS r FROM v),
a AS (SELECT k, avg(CASE WHEN b.nlabel = u.label THEN 1.0 ELSE 0.0 END) AS accuracy FROM b JOIN u USING (vec_id)
      WHERE r = 1 GROUP BY k)
SELECT k, accuracy, k = first(k ORDER BY accuracy DESC, k) OVER () AS is_best FROM a
"""


def knn_best_k_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions refitted with the best k of the sweep."""
    best = knn_k_sweep(spark, root).where("is_best").first()["k"]
    return embedding_knn_classify(spark, root, k=best)


def _kmeans(spark: SparkSession, root: str, k: int = 10):
    rows = usable(spark, root).cache()
    init_rows = rows.orderBy("vec_id").limit(k).select("embedding").collect()
    init = np.array([r[0] for r in init_rows], dtype=float)
    return rows, kmeans_fit(rows, "embedding", init)


def embedding_kmeans(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Cluster of every embedding after Lloyd's k-means from the k smallest ids' vectors."""
    rows, (centres, _, _, _) = _kmeans(spark, root, k)
    return assign_clusters(rows, "vec_id", "embedding", centres)


def embedding_kmeans_rounds(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Centres after every round, with the number of rounds and the convergence flag."""
    _, (_, history, rounds, converged) = _kmeans(spark, root, k)
    out = [(r, c, [float(x) for x in cen], rounds, converged)
           for r, hist in enumerate(history) for c, cen in enumerate(hist)]
    return spark.createDataFrame(out, "round int, cluster int, centre array<double>, rounds int, converged boolean")


def embedding_farthest_seeds(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Farthest-first seeds: start at the smallest id, then repeatedly the row farthest from
    the seeds chosen so far (smallest id on ties)."""
    rows = usable(spark, root).cache()
    return spark.createDataFrame(farthest_first(rows, "vec_id", "embedding", k),
                                 "step int, vec_id bigint, min_distance double")


def embedding_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity of every pair of labelled embeddings sharing a label (a < b).

    The output itself holds every same-label pair; labels are cut into bounded blocks so a
    label with a large share of the rows is spread over many tasks.
    """
    rows = usable(spark, root, labelled=True, as_stored=True)
    pairs = cosine_pairs_within(rows, "label", "vec_id", "embedding")
    return pairs.select(F.col("vec_id_a").alias("vec_a"), F.col("vec_id_b").alias("vec_b"),
                        F.col("label").cast("int").alias("label"), "cosine")


EMBEDDING_SIMILARITY_SQL = f"""
WITH u AS ({_USABLE_SQL} AND label IS NOT NULL)
SELECT a.vec_id AS vec_a, b.vec_id AS vec_b, CAST(a.label AS INTEGER) AS label,
       CASE WHEN sqrt(list_sum(list_transform(a.e, lambda x:x * x))) = 0 OR sqrt(list_sum(list_transform(b.e, lambda x:x * x))) = 0
            THEN NULL ELSE list_sum(list_transform(list_zip(a.e, b.e), lambda p:p[1] * p[2]))
                 / (sqrt(list_sum(list_transform(a.e, lambda x:x * x))) * sqrt(list_sum(list_transform(b.e, lambda x:x * x)))) END AS cosine
FROM u a JOIN u b ON a.label = b.label AND a.vec_id < b.vec_id
"""


def embedding_analogy(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Rows nearest by cosine to u(p1) + u(p2) - u(n1): the positives are the two smallest ids,
    the negative the third; the three inputs are excluded."""
    rows = usable(spark, root)
    keys = rows.orderBy("vec_id").limit(3).select("vec_id", "embedding").collect()
    if len(keys) < 3:
        return spark.createDataFrame([], "rank int, vec_id bigint, cosine double")
    units = [np.array(r["embedding"]) / np.linalg.norm(r["embedding"]) for r in keys]
    q = units[0] + units[1] - units[2]
    qlit = F.array(*[F.lit(float(x)) for x in q])
    cand = rows.where(~F.col("vec_id").isin(*[r["vec_id"] for r in keys]))
    scored = cand.select("vec_id", cosine("embedding", qlit).alias("cosine"))
    top = scored.orderBy(F.col("cosine").desc_nulls_last(), F.col("vec_id").asc()).limit(k)
    return top.select(F.row_number().over(_rank_window()).cast("int").alias("rank"), "vec_id", "cosine")


def _rank_window():
    from pyspark.sql import Window
    return Window.orderBy(F.col("cosine").desc_nulls_last(), F.col("vec_id").asc())


def embedding_distances(spark: SparkSession, root: str) -> DataFrame:
    """Dot product, norms and six distances between each usable row and the next by id.

    Neighbours in id order are paired through the distributed global index and an
    equi-join on position, not a single-partition window."""
    idx = with_global_index(usable(spark, root).select("vec_id", "embedding"), ["vec_id"], "_pos")
    a = idx.select(F.col("vec_id").alias("vec_a"), F.col("embedding").alias("ea"), "_pos")
    b = idx.select(F.col("vec_id").alias("vec_b"), F.col("embedding").alias("eb"), (F.col("_pos") - 1).alias("_pos"))
    pairs = a.join(b, on="_pos")
    m = vector_measures("ea", "eb", 3.0)
    return pairs.select("vec_a", "vec_b", *[m[name].alias(name) for name in
                                            ["dot", "norm_a", "norm_b", "euclidean", "manhattan", "minkowski3",
                                             "chebyshev"]],
                        m["hamming"].cast("int").alias("hamming"), m["cosine"].alias("cosine"))


EMBEDDING_DISTANCES_SQL = f"""
WITH u AS ({_USABLE_SQL}),
o AS (SELECT vec_id, e, lead(vec_id) OVER (ORDER BY vec_id) AS nb, lead(e) OVER (ORDER BY vec_id) AS ne FROM u),
z AS (SELECT vec_id AS vec_a, nb AS vec_b, list_zip(e, ne) AS p, e, ne FROM o WHERE nb IS NOT NULL)
SELECT vec_a, vec_b,
       list_sum(list_transform(p, lambda x:x[1] * x[2])) AS dot,
       sqrt(list_sum(list_transform(e, lambda x:x * x))) AS norm_a,
       sqrt(list_sum(list_transform(ne, lambda x:x * x))) AS norm_b,
       sqrt(list_sum(list_transform(p, lambda x:(x[1] - x[2]) * (x[1] - x[2])))) AS euclidean,
       list_sum(list_transform(p, lambda x:abs(x[1] - x[2]))) AS manhattan,
       pow(list_sum(list_transform(p, lambda x:pow(abs(x[1] - x[2]), 3))), 1.0 / 3) AS minkowski3,
       list_max(list_transform(p, lambda x:abs(x[1] - x[2]))) AS chebyshev,
       CAST(list_sum(list_transform(p, lambda x:CASE WHEN x[1] <> x[2] THEN 1 ELSE 0 END)) AS INTEGER) AS hamming,
       CASE WHEN sqrt(list_sum(list_transform(e, lambda x:x * x))) = 0 OR sqrt(list_sum(list_transform(ne, lambda x:x * x))) = 0 THEN NULL
            ELSE list_sum(list_transform(p, lambda x:x[1] * x[2])) / (sqrt(list_sum(list_transform(e, lambda x:x * x)))
                 * sqrt(list_sum(list_transform(ne, lambda x:x * x)))) END AS cosine
FROM z
"""


def _gram(spark: SparkSession, root: str):
    return gram_summary(usable(spark, root), "embedding", DIM)


def embedding_svd(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Leading singular values and right singular vectors of the (uncentred) embedding
    matrix, from the eigen-decomposition of its distributed Gram matrix."""
    _, _, g = _gram(spark, root)
    vals, vecs = leading_eigen(g, k)
    return components_frame(spark, np.sqrt(np.maximum(vals, 0.0)), vecs, "singular_value")


def embedding_svd_left(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Left singular vectors as (vec_id, component, value) = A v / sigma."""
    _, _, g = _gram(spark, root)
    vals, vecs = leading_eigen(g, k)
    return project_rows(usable(spark, root), "vec_id", "embedding", vecs, scale=np.sqrt(np.maximum(vals, 1e-300)),
                        name="value")


def embedding_pca(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Principal components of the centred embeddings with absolute explained variance."""
    n, s, g = _gram(spark, root)
    vals, vecs = leading_eigen(covariance_from_gram(n, s, g), k)
    return components_frame(spark, vals, vecs, "explained_variance")


def embedding_pca_scores(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Projected rows (vec_id, component, score) of the centred data."""
    n, s, g = _gram(spark, root)
    _, vecs = leading_eigen(covariance_from_gram(n, s, g), k)
    return project_rows(usable(spark, root), "vec_id", "embedding", vecs, center=s / n)


def matrix_product(spark: SparkSession, root: str) -> DataFrame:
    """Gram matrix of the embedding table as (i, j, v) cells: A^T times A with A's cells
    (vec_id, position, value); null elements contribute nothing."""
    e = read_table(spark, root, "embeddings")
    a = array_to_cells(e.where(F.col("embedding").isNotNull()), "vec_id", "embedding")
    return matmul(transpose(a), a).select("i", "j", "v")


MATRIX_PRODUCT_SQL = """
WITH c AS (SELECT vec_id, CAST(generate_subscripts(embedding, 1) - 1 AS BIGINT) AS j, CAST(unnest(embedding) AS DOUBLE) AS v
           FROM embeddings WHERE embedding IS NOT NULL)
SELECT a.j AS i, b.j AS j, coalesce(sum(a.v * b.v), 0) AS v FROM c a JOIN c b USING (vec_id) GROUP BY a.j, b.j
"""

# Pixel arrays are read as one channel; mean and deviation 0.5 map [0, 1] to [-1, 1].
PIXEL_CHANNELS = 1
PIXEL_MEAN = [0.5]
PIXEL_STD = [0.5]


def pixel_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding read as a pixel array: scaled by 255, normalised per channel, and the
    inverse mapping (clamped to [0, 1]) of the normalised values."""
    rows = usable(spark, root)
    norm = normalize_pixels("embedding", PIXEL_CHANNELS, PIXEL_MEAN, PIXEL_STD)
    return rows.select("vec_id", norm.alias("normalized")) \
        .withColumn("restored", denormalize_pixels("normalized", PIXEL_CHANNELS, PIXEL_MEAN, PIXEL_STD))


def class_names(n: int) -> list[str]:
    """Names of the output classes of a score vector: class_00, class_01, ..."""
    return [f"class_{i:02d}" for i in range(n)]


def logit_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding read as a logit vector: softmax, best class, its name and confidence."""
    return decode_scores(usable(spark, root), "embedding", class_names(DIM), ["vec_id"])


# Layer sizes of the supplied dense network and the activation after each hidden layer.
NETWORK_LAYERS = [DIM, 16, 8, 3]
NETWORK_ACTIVATIONS = ["relu", "tanh"]
NETWORK_SEED = 7


def supplied_weights(layers=NETWORK_LAYERS, seed: int = NETWORK_SEED):
    """Deterministic weights and biases standing for a trained network's parameters."""
    rng = np.random.default_rng(seed)
    return [(rng.normal(0, 1 / np.sqrt(a), size=(a, b)), rng.normal(0, 0.1, size=b))
            for a, b in zip(layers[:-1], layers[1:])]


def score_dense_network(df: DataFrame, key: str, vec: str, weights, activations) -> DataFrame:
    """Batch inference of a dense network: Arrow batches go through NumPy matrix products
    with the (small, shipped with the task) weights; softmax output and best class."""
    acts = {"relu": lambda x: np.maximum(x, 0.0), "tanh": np.tanh, "sigmoid": lambda x: 1 / (1 + np.exp(-x))}

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[vec].to_numpy()).astype(float)
            for (w, b), act in zip(weights[:-1], activations):
                x = acts[act](x @ w + b)
            z = x @ weights[-1][0] + weights[-1][1]
            z = z - z.max(axis=1, keepdims=True)
            p = np.exp(z)
            p = p / p.sum(axis=1, keepdims=True)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "probabilities": list(p),
                                "best_class": p.argmax(axis=1).astype("int32")})

    schema = f"{key} long, probabilities array<double>, best_class int"
    return df.select(key, vec).mapInPandas(run, schema)


def dense_network_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities and best class of every embedding under the supplied network."""
    return score_dense_network(usable(spark, root), "vec_id", "embedding", supplied_weights(), NETWORK_ACTIVATIONS)

