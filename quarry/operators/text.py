"""Text operators: vocabularies, token ids, term counts and a multinomial naive Bayes filter.

Documents are rows ``(doc key, text)``. Tokens are produced by column expressions
(:mod:`quarry.functions.text`), exploded to ``(doc, position, token)`` rows and aggregated;
vocabularies and class-term tables are DataFrames joined by term, so nothing proportional
to the corpus is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import with_global_index

UNKNOWN_TOKEN = "<unk>"


def english_stop_words() -> list[str]:
    """The English stop-word list that ships with Spark ML."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def build_vocabulary(docs: DataFrame, tokens: Column, unknown: str = UNKNOWN_TOKEN) -> DataFrame:
    """``(token, token_id, n)``: ``unknown`` is id 0 with n 0; other tokens are numbered from 1
    by falling count, then token. Counting is a grouped aggregate; the numbering uses the
    distributed global index, so a large vocabulary is never sorted in one task."""
    spark = docs.sparkSession
    counts = (docs.select(F.explode(tokens).alias("token"))
              .where(F.col("token") != F.lit(unknown))
              .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    ranked = with_global_index(counts, [F.col("n").desc(), F.col("token").asc()], "_pos")
    known = ranked.select("token", (F.col("_pos") + 1).alias("token_id"), "n")
    unk = spark.range(1).select(F.lit(unknown).alias("token"), F.lit(0).cast("bigint").alias("token_id"),
                                F.lit(0).cast("bigint").alias("n"))
    return unk.unionByName(known)


def encode_tokens(docs: DataFrame, key: str, tokens: Column, vocabulary: DataFrame) -> DataFrame:
    """``(key, token_ids, n_tokens)``: each document's token ids in token order; tokens not in
    the vocabulary get 0; a document without tokens gets an empty list.

    Tokens are exploded with their positions and joined to the vocabulary by token (a shuffle
    join; adaptive execution splits very frequent tokens), then reassembled per document by
    sorting ``(position, id)`` structs. One document's tokens are one group, bounded by its
    length.
    """
    exploded = docs.select(key, F.posexplode(tokens).alias("_pos", "token"))
    vocab = vocabulary.select("token", "token_id")
    ids = exploded.join(vocab, on="token", how="left").select(
        key, F.struct("_pos", F.coalesce("token_id", F.lit(0)).cast("bigint").alias("id")).alias("_t"))
    grouped = ids.groupBy(key).agg(F.array_sort(F.collect_list("_t")).alias("_ts"))
    every = docs.select(key).join(grouped, on=key, how="left")
    token_ids = F.coalesce(F.transform("_ts", lambda s: s["id"]), F.array().cast("array<bigint>"))
    return every.select(key, token_ids.alias("token_ids"), F.size(token_ids).alias("n_tokens"))


def term_counts(docs: DataFrame, key: str, terms: Column, stop_words: Sequence[str] = ()) -> DataFrame:
    """``(key, term, n)``: occurrences of each term in each document, stop words removed."""
    exploded = docs.select(key, F.explode(terms).alias("term"))
    if stop_words:
        exploded = exploded.where(~F.col("term").isin(*stop_words))
    return exploded.groupBy(key, "term").agg(F.count(F.lit(1)).cast("int").alias("n"))


def fit_naive_bayes(counts: DataFrame, labels: DataFrame, key: str, label: str, alpha: float = 1.0):
    """Multinomial naive Bayes from training term counts.

    Returns ``(term_table, priors)``: ``term_table`` has one row per vocabulary term with a
    ``log_p`` map from class to ``log((count + alpha) / (class total + alpha * |V|))``;
    ``priors`` is a small dict class -> (log prior, log of the unseen-term probability).
    Priors are the unsmoothed class shares of the training documents.
    """
    labelled = counts.join(labels.select(key, label), on=key)
    class_term = labelled.groupBy("term", label).agg(F.sum("n").alias("c"))
    vocab_size = counts.select("term").distinct().count()
    class_totals = {r[label]: r["t"] for r in
                    labelled.groupBy(label).agg(F.sum("n").alias("t")).collect()}
    doc_counts = {r[label]: r["d"] for r in labels.groupBy(label).agg(F.count(F.lit(1)).alias("d")).collect()}
    n_docs = sum(doc_counts.values())
    priors = {}
    for cls, d in doc_counts.items():
        total = class_totals.get(cls, 0)
        priors[cls] = (math.log(d / n_docs), -math.log(total + alpha * vocab_size))
    denom = F.create_map(*[x for cls, (_, unseen) in priors.items()
                           for x in (F.lit(cls), F.lit(unseen))])
    table = (class_term.select("term", label, (F.log(F.col("c") + F.lit(alpha))
                                                + F.element_at(denom, F.col(label))).alias("lp"))
             .groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct(label, "lp"))).alias("log_p")))
    return table, priors


def score_naive_bayes(counts: DataFrame, docs: DataFrame, key: str, table: DataFrame, priors: dict,
                      alpha: float = 1.0) -> DataFrame:
    """``(key, prediction)`` for every document in ``docs``: the class with the largest log
    prior plus count-weighted log term probabilities; terms outside the vocabulary are
    ignored; ties go to the smallest class."""
    classes = sorted(priors)
    known = counts.join(table, on="term")
    sums = known.groupBy(key).agg(*[
        F.sum(F.col("n") * F.coalesce(F.col("log_p")[F.lit(c)], F.lit(priors[c][1] + math.log(alpha))))
        .alias(f"_s{i}") for i, c in enumerate(classes)])
    scored = docs.select(key).join(sums, on=key, how="left")
    cands = [F.struct((F.lit(priors[c][0]) + F.coalesce(F.col(f"_s{i}"), F.lit(0.0))).alias("s"),
                      F.lit(-i).alias("neg")) for i, c in enumerate(classes)]
    top = F.greatest(*cands) if len(cands) > 1 else cands[0]
    class_arr = F.array(*[F.lit(c) for c in classes])
    return scored.select(key, F.get(class_arr, -top["neg"]).alias("prediction"))
