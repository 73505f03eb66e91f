"""Text messages labelled ham or spam: vocabulary, encodings, splits and a spam filter.

Input table ``messages``: ``msg_id``, label ``v1`` (ham/spam), text ``v2`` and spill-over
columns from unquoted commas, which the jobs drop. Texts carry mixed case, tabs, entities,
emoji and accents; some are very long and are processed whole.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import basic_english_tokens, word_terms
from quarry.operators.classification import confusion_long, classification_report
from quarry.operators.features import random_split, stratified_folds, stratified_sample
from quarry.operators.ordering import token_offsets
from quarry.operators.text import build_vocabulary, encode_tokens, english_stop_words, fit_naive_bayes, \
    score_naive_bayes, term_counts
from quarry.session import read_table
from quarry.streaming.lines import StreamRun, stream_batches

SEED = 42
TEST_SIZE = 0.33
SAMPLE_FRACTION = 0.1
BATCH_SIZE = 64
FOLDS = 5
LABELS = {0: "ham", 1: "spam"}


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages").select("msg_id", "v1", "v2")


def message_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Token vocabulary: '<unk>' is 0, then ids by falling count and token."""
    return build_vocabulary(_messages(spark, root), basic_english_tokens("v2"))


def _token_sql() -> str:
    # The same tokenisation written for DuckDB.
    return ("list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
            "lower(v2), '\"', '', 'g'), '<br />', ' ', 'g'), '[;:]', ' ', 'g'), '([''.,()!?])', ' \\1 ', 'g'), "
            "'\\s+'), lambda x: x <> '')")


MESSAGE_VOCABULARY_SQL = f"""
WITH t AS (SELECT unnest({_token_sql()}) AS token FROM messages),
c AS (SELECT token, count(*) AS n FROM t WHERE token <> '<unk>' GROUP BY token)
SELECT '<unk>' AS token, CAST(0 AS BIGINT) AS token_id, CAST(0 AS BIGINT) AS n
UNION ALL
SELECT token, row_number() OVER (ORDER BY n DESC, token COLLATE "C") AS token_id, n FROM c
"""


def message_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each message as the ordered list of its vocabulary ids."""
    msgs = _messages(spark, root)
    tokens = basic_english_tokens("v2")
    vocab = build_vocabulary(msgs, tokens)
    return encode_tokens(msgs, "msg_id", tokens, vocab)


MESSAGE_TOKEN_IDS_SQL = f"""
WITH t AS (SELECT msg_id, {_token_sql()} AS toks FROM messages),
e AS (SELECT msg_id, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM t),
v AS ({MESSAGE_VOCABULARY_SQL}),
j AS (SELECT e.msg_id, e.pos, coalesce(v.token_id, 0) AS id FROM e LEFT JOIN v USING (token)),
l AS (SELECT msg_id, list(id ORDER BY pos) AS ids FROM j GROUP BY msg_id)
SELECT t.msg_id, CAST(coalesce(l.ids, []) AS BIGINT[]) AS token_ids, CAST(len(t.toks) AS INTEGER) AS n_tokens
FROM t LEFT JOIN l USING (msg_id)
"""


def message_token_offsets(spark: SparkSession, root: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Start offset of each message's ids inside its batch of ``batch_size`` messages."""
    counts = _messages(spark, root).select("msg_id", F.size(basic_english_tokens("v2")).alias("n_tokens"))
    return token_offsets(counts, "msg_id", "n_tokens", batch_size).select("msg_id", "batch", "offset", "n_tokens")


MESSAGE_TOKEN_OFFSETS_SQL = f"""
WITH c AS (SELECT msg_id, CAST(len({_token_sql()}) AS INTEGER) AS n_tokens,
                  CAST(floor((row_number() OVER (ORDER BY msg_id) - 1) / 64) AS BIGINT) AS batch FROM messages)
SELECT msg_id, batch,
       CAST(coalesce(sum(n_tokens) OVER (PARTITION BY batch ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS offset,
       n_tokens
FROM c
"""


def split_messages(msgs: DataFrame, seed: int = SEED, test_size: float = TEST_SIZE) -> DataFrame:
    """Messages with ``is_test``: exactly ceil(test_size * n) test rows chosen by a seeded hash
    of msg_id."""
    return random_split(msgs, "msg_id", test_size, seed, exact=True)


def message_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded exact-size train/test membership of every message."""
    return split_messages(_messages(spark, root)).select("msg_id", "is_test")


def message_stratified_sample(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """round-half-up(fraction * n) messages of each label, chosen by a seeded hash."""
    return stratified_sample(_messages(spark, root), "msg_id", "v1", fraction, SEED).select("msg_id", "v1")


def _terms(df: DataFrame, stop_words) -> DataFrame:
    return term_counts(df, "msg_id", word_terms("v2"), stop_words)


def message_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per message and training-vocabulary term, its count (stop words removed)."""
    split = split_messages(_messages(spark, root))
    counts = _terms(split, english_stop_words())
    train_ids = split.where(~F.col("is_test")).select("msg_id")
    vocab = counts.join(train_ids, on="msg_id", how="left_semi").select("term").distinct()
    return counts.join(vocab, on="term", how="left_semi").select("msg_id", "term", "n")


def _labelled(msgs: DataFrame) -> DataFrame:
    return msgs.withColumn("label", F.when(F.col("v1") == "spam", 1).otherwise(0))


def naive_bayes_predictions(train: DataFrame, test: DataFrame, stop_words) -> DataFrame:
    """``(msg_id, label, prediction)`` for the test messages of a filter fitted on ``train``:
    vocabulary and class-term counts come from the training messages only."""
    train_counts = _terms(train, stop_words)
    table, priors = fit_naive_bayes(train_counts, train, "msg_id", "label")
    test_counts = _terms(test, stop_words)
    pred = score_naive_bayes(test_counts, test, "msg_id", table, priors)
    return test.select("msg_id", "label").join(pred, on="msg_id")


def _spam_split(spark: SparkSession, root: str):
    split = split_messages(_labelled(_messages(spark, root))).cache()
    return split.where(~F.col("is_test")), split.where(F.col("is_test"))


def spam_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled confusion counts (actual, predicted, n) of the held-out messages."""
    train, test = _spam_split(spark, root)
    pred = naive_bayes_predictions(train, test, english_stop_words())
    return confusion_long(pred, "label", "prediction", list(LABELS))


def spam_filter(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out accuracy and per-class precision, recall and F1 of the naive Bayes filter."""
    cm = spam_confusion(spark, root)
    return classification_report(spark, cm, LABELS)


@dataclass
class SpamFilter:
    """A fitted filter: per term the log of its spam over its ham likelihood, and the log odds of spam."""

    terms: DataFrame
    log_odds: float

    @classmethod
    def fit(cls, train: DataFrame) -> SpamFilter:
        """Fit the filter of :func:`spam_filter` on messages with their label ``v1``."""
        rows = _labelled(train)
        table, priors = fit_naive_bayes(_terms(rows, english_stop_words()), rows, "msg_id", "label")
        if set(priors) != {0, 1}:
            raise ValueError("training needs messages of both labels")
        weight = F.coalesce(F.col("log_p")[1], F.lit(priors[1][1])) - F.coalesce(F.col("log_p")[0], F.lit(priors[0][1]))
        return cls(table.select("term", weight.alias("weight")), priors[1][0] - priors[0][0])

    def save(self, path: str) -> None:
        self.terms.write.parquet(f"{path}/terms")
        self.terms.sparkSession.createDataFrame([(self.log_odds,)], "log_odds double").write.parquet(f"{path}/odds")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpamFilter:
        return cls(spark.read.parquet(f"{path}/terms"), spark.read.parquet(f"{path}/odds").first()[0])

    def score(self, messages: DataFrame) -> DataFrame:
        """Add ``spam_probability`` and ``predicted``; a message without known terms gets the training share of spam."""
        rows = messages.withColumn("_row", F.monotonically_increasing_id())
        known = term_counts(rows, "_row", word_terms("v2"), english_stop_words()).join(self.terms, "term")
        sums = known.groupBy("_row").agg(F.sum(F.col("n") * F.col("weight")).alias("_sum"))
        odds = F.coalesce("_sum", F.lit(0.0)) + F.lit(self.log_odds)
        return (rows.join(sums, "_row", "left").withColumn("spam_probability", 1 / (1 + F.exp(-odds))).drop("_row", "_sum")
                .withColumn("predicted", F.when(F.col("spam_probability") > 0.5, "spam").otherwise("ham")))


def score_message_stream(messages: DataFrame, filter_path: str, sink: str, checkpoint: str) -> StreamRun:
    """Score a stream of messages with a saved filter, each message once, also over restarts."""
    spam_filter = SpamFilter.load(messages.sparkSession, filter_path)
    return stream_batches(messages, spam_filter.score, sink, checkpoint)


def spam_cross_validation(spark: SparkSession, root: str, folds: int = FOLDS) -> DataFrame:
    """Accuracy on each of ``folds`` label-stratified folds of the training messages, each
    scored by a filter fitted on the other folds (vocabulary from those folds only).

    All folds are fitted and scored in one plan: the class-term counts of the rows of every
    fold are summed once, then added into the training table of each other fold, so the
    count table of fold g covers exactly the rows outside g. Only per-fold class totals,
    document counts and vocabulary sizes (a few numbers per fold) reach the driver.
    """
    train, _ = _spam_split(spark, root)
    folded = stratified_folds(train, "msg_id", "label", folds, SEED).select("msg_id", "label", "fold", "v2").cache()
    stop_words = english_stop_words()
    counts = _terms(folded, stop_words).join(folded.select("msg_id", "label", "fold"), on="msg_id")
    per_fold = counts.groupBy("fold", "label", "term").agg(F.sum("n").alias("c"))
    others = F.filter(F.array(*[F.lit(g) for g in range(1, folds + 1)]), lambda g: g != F.col("fold"))
    table = (per_fold.select(F.explode(others).alias("g"), "label", "term", "c")
             .groupBy("g", "label", "term").agg(F.sum("c").alias("c")))
    vocab = {r["g"]: r["v"] for r in table.groupBy("g").agg(F.count_distinct("term").alias("v")).collect()}
    totals = {(r["g"], r["label"]): r["t"] for r in table.groupBy("g", "label").agg(F.sum("c").alias("t")).collect()}
    docs = {(r["fold"], r["label"]): r["d"] for r in folded.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("d")).collect()}
    classes = sorted(LABELS)
    prior, unseen = {}, {}
    for g in range(1, folds + 1):
        n_docs = {c: sum(d for (f, lab), d in docs.items() if f != g and lab == c) for c in classes}
        total_docs = sum(n_docs.values())
        for c in classes:
            prior[(g, c)] = math.log(n_docs[c] / total_docs) if n_docs[c] else float("-inf")
            unseen[(g, c)] = -math.log(totals.get((g, c), 0) + vocab.get(g, 0))

    def lookup(values: dict, cls) -> "F.Column":
        return F.element_at(F.create_map(*[x for (g, c), v in values.items() if c == cls
                                           for x in (F.lit(g), F.lit(v))]), F.col("g"))

    lp = table.groupBy("g", "term").agg(*[F.max(F.when(F.col("label") == c, F.log(F.col("c") + 1.0)))
                                          .alias(f"_l{c}") for c in classes])
    held = counts.select(F.col("fold").alias("g"), "msg_id", "term", "n")
    sums = (held.join(lp, on=["g", "term"])
            .groupBy("g", "msg_id").agg(*[F.sum(F.col("n") * (F.coalesce(F.col(f"_l{c}"), F.lit(0.0))
                                                              + lookup(unseen, c))).alias(f"_s{c}")
                                          for c in classes]))
    scored = folded.select(F.col("fold").alias("g"), "msg_id", "label").join(sums, on=["g", "msg_id"], how="left")
    cands = [F.struct((lookup(prior, c) + F.coalesce(F.col(f"_s{c}"), F.lit(0.0))).alias("s"),
                      F.lit(-i).alias("neg")) for i, c in enumerate(classes)]
    pred = F.get(F.array(*[F.lit(c) for c in classes]), -F.greatest(*cands)["neg"])
    out = (scored.withColumn("prediction", pred)
           .groupBy(F.col("g").cast("int").alias("fold"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")))
    return out.select("fold", F.col("rows").cast("bigint").alias("rows"), "accuracy")


def spam_cross_validation_by_refit(spark: SparkSession, root: str, folds: int = FOLDS) -> DataFrame:
    """The same fold accuracies computed by refitting the filter once per fold."""
    train, _ = _spam_split(spark, root)
    folded = stratified_folds(train, "msg_id", "label", folds, SEED).cache()
    stop_words = english_stop_words()
    rows = []
    for f in range(1, folds + 1):
        pred = naive_bayes_predictions(folded.where(F.col("fold") != f), folded.where(F.col("fold") == f), stop_words)
        r = pred.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
        rows.append((f, int(r["n"]), float(r["acc"]) if r["acc"] is not None else 0.0))
    return spark.createDataFrame(rows, "fold int, rows bigint, accuracy double")


EMBEDDING_SIZE = 50
#: Least number of parts that the vectors are fitted on side by side, and most messages of a part.
#: The result depends on the number of parts, so it follows from the messages and not from the cluster.
EMBEDDING_PARTITIONS = 4
EMBEDDING_PART_ROWS = 50_000


def message_embeddings(spark: SparkSession, root: str, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Each message as the mean of its token vectors, the vectors fitted by skip-gram
    Word2Vec on the messages' tokens. Every token has a vector, however rare it is."""
    docs = _messages(spark, root).select("msg_id", basic_english_tokens("v2").alias("tokens"))
    parts = max(EMBEDDING_PARTITIONS, -(-docs.count() // EMBEDDING_PART_ROWS))
    model = Word2Vec(vectorSize=size, minCount=1, seed=SEED, inputCol="tokens", outputCol="_vec",
                     numPartitions=parts, maxIter=1).fit(docs)
    return model.transform(docs).select("msg_id", F.size("tokens").alias("n_tokens"),
                                        vector_to_array("_vec").alias("embedding"))
