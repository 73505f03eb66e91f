"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode a corpus.

``STAGES`` lists the steps in order. Each takes the documents that the one before it kept and
returns a DataFrame; all but the last return the columns of ``documents``. Between steps the
documents are written as Parquet and read again, so a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import default_tokenizer_file, encode
from quarry.llm.contamination import drop_contaminated
from quarry.llm.ngram_join import drop_similar
from quarry.llm.personal_data import redact_documents
from quarry.llm.quality import score_documents
from quarry.session import read_table, scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_documents(docs, read_table(spark, sf_dir, "labels"))
    return scored.where("predicted = 1").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_similar(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    return redact_documents(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in place of its text."""
    ids = encode(spark, F.col("text"), default_tokenizer_file())
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good),
    ("similar texts", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
