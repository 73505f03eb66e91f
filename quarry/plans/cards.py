"""Poker hands: profiling, order-independent deduplication and a random-forest classifier.

Input table ``card_hands``: five (suit, rank) cards and the hand's class 0-9. Cells are
sometimes null, whole rows repeat, and the same hand recurs with its cards in another order.
A hand's class does not depend on card order, so the cards are put in one canonical order
before duplicates are removed and before the model sees them (for training and test rows
alike).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.cards import canonical_pairs
from quarry.operators.features import stable_hash
from quarry.operators.profile import describe, null_counts
from quarry.operators.relational import drop_missing, duplicate_count
from quarry.operators.stats import correlation_pairs
from quarry.session import read_table, scratch_path

CARD_COLUMNS = [f"{kind}{i}" for i in range(1, 6) for kind in ("suit", "rank")]
HAND_COLUMNS = CARD_COLUMNS + ["hand_class"]
PAIRS = [(f"suit{i}", f"rank{i}") for i in range(1, 6)]
SEED = 42
TEST_PERCENT = 20

# The declared layout of the hand files: eleven nullable integers.
HAND_SCHEMA = T.StructType([T.StructField(c, T.IntegerType(), True) for c in HAND_COLUMNS])


def _hands(spark: SparkSession, root: str) -> DataFrame:
    """The hands with the declared nullable integer schema."""
    raw = read_table(spark, root, "card_hands")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HAND_SCHEMA.fields])


def canonical_order(df: DataFrame) -> DataFrame:
    """Cards of each hand sorted by their packed suit-rank value; other columns kept."""
    ordered = canonical_pairs(PAIRS)
    cols = {}
    for (a, b), (first, second) in zip(PAIRS, ordered):
        cols[a] = first
        cols[b] = second
    return df.withColumns(cols)


def dedupe_hands(df: DataFrame) -> DataFrame:
    """Complete hands in canonical order, one row per distinct (cards, class)."""
    return canonical_order(drop_missing(df, HAND_COLUMNS)).select(*HAND_COLUMNS).distinct()


def card_hand_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct complete hands with their cards in canonical order."""
    return dedupe_hands(_hands(spark, root))


CARD_HAND_DEDUPE_SQL = """
WITH c AS (
  SELECT hand_class, list_sort([
    {'p': CAST(CAST(suit1 AS VARCHAR) || CAST(rank1 AS VARCHAR) AS BIGINT), 's': suit1, 'r': rank1},
    {'p': CAST(CAST(suit2 AS VARCHAR) || CAST(rank2 AS VARCHAR) AS BIGINT), 's': suit2, 'r': rank2},
    {'p': CAST(CAST(suit3 AS VARCHAR) || CAST(rank3 AS VARCHAR) AS BIGINT), 's': suit3, 'r': rank3},
    {'p': CAST(CAST(suit4 AS VARCHAR) || CAST(rank4 AS VARCHAR) AS BIGINT), 's': suit4, 'r': rank4},
    {'p': CAST(CAST(suit5 AS VARCHAR) || CAST(rank5 AS VARCHAR) AS BIGINT), 's': suit5, 'r': rank5}]) AS k
  FROM card_hands
  WHERE suit1 IS NOT NULL AND rank1 IS NOT NULL AND suit2 IS NOT NULL AND rank2 IS NOT NULL
    AND suit3 IS NOT NULL AND rank3 IS NOT NULL AND suit4 IS NOT NULL AND rank4 IS NOT NULL
    AND suit5 IS NOT NULL AND rank5 IS NOT NULL AND hand_class IS NOT NULL
)
SELECT DISTINCT
  CAST(k[1].s AS INTEGER) AS suit1, CAST(k[1].r AS INTEGER) AS rank1,
  CAST(k[2].s AS INTEGER) AS suit2, CAST(k[2].r AS INTEGER) AS rank2,
  CAST(k[3].s AS INTEGER) AS suit3, CAST(k[3].r AS INTEGER) AS rank3,
  CAST(k[4].s AS INTEGER) AS suit4, CAST(k[4].r AS INTEGER) AS rank4,
  CAST(k[5].s AS INTEGER) AS suit5, CAST(k[5].r AS INTEGER) AS rank5,
  CAST(hand_class AS INTEGER) AS hand_class
FROM c
"""


def card_hand_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column before and after incomplete hands are dropped."""
    hands = _hands(spark, root)
    before = null_counts(hands).withColumn("stage", F.lit("raw"))
    after = null_counts(drop_missing(hands, HAND_COLUMNS)).withColumn("stage", F.lit("complete"))
    return before.unionByName(after).select("stage", "column_name", "n_missing", "n_present")


def card_hand_raw_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw table minus its distinct rows."""
    return duplicate_count(_hands(spark, root))


def card_hand_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every card column."""
    return describe(_hands(spark, root), CARD_COLUMNS)


def card_hand_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r for every ordered pair of distinct hand columns (110 rows), computed from
    one aggregate of co-moments over the whole table."""
    return correlation_pairs(_hands(spark, root), HAND_COLUMNS, ordered=True).select("col_a", "col_b", "r")


def _pearson_sql(a: str, b: str) -> str:
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({a}, {b}) >= 2 "
            f"AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN regr_sxy({a}, {b}) / "
            f"sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r FROM card_hands")


CARD_HAND_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    _pearson_sql(a, b) for a in HAND_COLUMNS for b in HAND_COLUMNS if a != b)


def split_hands(hands: DataFrame, seed: int = SEED, test_percent: int = TEST_PERCENT):
    """Seeded split on a hash of the whole hand: about ``test_percent`` % test rows. The
    hash depends only on the row's values, so it is stable across runs and partitionings."""
    h = stable_hash(seed, *HAND_COLUMNS)
    flagged = hands.withColumn("_test", (h % 100) < test_percent)
    return flagged.where(~F.col("_test")).drop("_test"), flagged.where(F.col("_test")).drop("_test")


def hand_forest(trees: int = 10, seed: int = SEED) -> Pipeline:
    """Assemble the ten card columns and fit a random forest of ``trees`` trees."""
    assembler = VectorAssembler(inputCols=CARD_COLUMNS, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, labelCol="label", featuresCol="features", seed=seed,
                                    maxDepth=10, maxBins=32)
    return Pipeline(stages=[assembler, forest])


def train_hand_classifier(hands: DataFrame, model_path: str | None = None, trees: int = 10):
    """Canonical, deduplicated hands -> (fitted model, train rows, test rows, scored test).

    When ``model_path`` is given the model is saved there and the scoring uses the reloaded
    copy, so what is written is what is evaluated.
    """
    clean = dedupe_hands(hands).withColumn("label", F.col("hand_class").cast("double"))
    train, test = split_hands(clean)
    train = train.cache()
    model = hand_forest(trees).fit(train)
    if model_path is not None:
        model.write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
    scored = model.transform(canonical_order(test))
    return model, train, test, scored


def card_hand_training(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train the ten-tree forest on canonical hands, save and reload it, and report hold-out
    accuracy and error."""
    path = model_path or scratch_path(spark, "models/card_hands")
    _, train, test, scored = train_hand_classifier(_hands(spark, root), path)
    n_train = train.count()
    metrics = scored.agg(F.count(F.lit(1)).alias("test_rows"),
                         F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    train.unpersist()
    return metrics.select(F.lit(n_train).cast("bigint").alias("train_rows"), "test_rows",
                          F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
                          (F.lit(1.0) - F.coalesce("accuracy", F.lit(0.0))).alias("test_error"))
