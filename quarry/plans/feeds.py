"""Jobs over the socket feed: log severity counts and three streaming jobs.

Input table ``feed_lines``: one received line per row with its arrival stamp and channel
(``app_log``, ``numbers`` or ``products``). The streaming jobs read the table's file as a
file stream, so they run unchanged on a folder that keeps receiving files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.profile import severity_counts
from quarry.session import read_table, scratch_path
from quarry.streaming.lines import file_line_stream, latest_counts, rounded_numbers, stream_batch_counts, \
    stream_batch_sums, stream_window_counts

# Severity levels that count, exactly as written at the start of a log line.
LEVELS = ["INFO", "DEBUG", "WARN", "ERROR", "CRITICAL"]

#: Bytes of feed files that one micro-batch takes; a larger file is a batch of its own.
BATCH_BYTES = 256 * 2 ** 20

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("value", T.StringType()),
])


def log_severity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per severity level of the application log; an empty log is an error."""
    logs = read_table(spark, root, "feed_lines").where(F.col("channel") == "app_log").select("value")
    if logs.isEmpty():
        raise ValueError("no app_log lines in feed_lines: nothing to count")
    return severity_counts(logs, "value", LEVELS)


LOG_SEVERITY_COUNTS_SQL = """
SELECT split_part(value, ' ', 1) AS level, count(*) AS n FROM feed_lines
WHERE channel = 'app_log' AND split_part(value, ' ', 1) IN ('INFO', 'DEBUG', 'WARN', 'ERROR', 'CRITICAL')
GROUP BY 1
"""


def feed_stream(spark: SparkSession, root: str, channel: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed table, one file or a folder of part files, read as a stream; one channel."""
    # A pattern matches either; a plain path would have to be a folder.
    table = f"{root.rstrip('/')}/feed_lines.parque[t]"
    stream = file_line_stream(spark, table, FEED_SCHEMA, "*.parquet", files_per_batch, batch_bytes=BATCH_BYTES)
    return stream.where(F.col("channel") == channel)


def number_stream_counts(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Run the per-batch integer counts over the numbers feed and return their sum per value."""
    base = run_dir or scratch_path(spark, "streams/number_counts")
    run = stream_batch_counts(rounded_numbers(feed_stream(spark, root, "numbers")),
                              f"{base}/out", f"{base}/checkpoint")
    return (spark.read.parquet(run.sink).groupBy("value").agg(F.sum("n").alias("n"))
            .select(F.col("value").cast("bigint").alias("value"), F.col("n").cast("bigint").alias("n")))


NUMBER_TOKENS_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(value, '[ ,]')) AS tok FROM feed_lines WHERE channel = 'numbers'),
x AS (SELECT TRY_CAST(tok AS DOUBLE) AS x FROM t WHERE tok <> ''),
r AS (SELECT CAST(round_even(x, 0) AS BIGINT) AS v FROM x WHERE x IS NOT NULL AND isfinite(x))
"""

NUMBER_STREAM_COUNTS_SQL = NUMBER_TOKENS_SQL + "SELECT v AS value, count(*) AS n FROM r GROUP BY v"


def number_stream_total(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Run the per-batch sums over the numbers feed and return the overall total and count."""
    base = run_dir or scratch_path(spark, "streams/number_total")
    run = stream_batch_sums(rounded_numbers(feed_stream(spark, root, "numbers")),
                            f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(run.sink).agg(F.sum("total").cast("bigint").alias("total"),
                                            F.sum("n").cast("bigint").alias("n"))


NUMBER_STREAM_TOTAL_SQL = NUMBER_TOKENS_SQL + "SELECT CAST(sum(v) AS BIGINT) AS total, count(*) AS n FROM r"


def product_window_counts(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Lines per product word in one-minute tumbling windows of arrival time, newest first."""
    base = run_dir or scratch_path(spark, "streams/product_windows")
    products = feed_stream(spark, root, "products").select("arrived_at", F.col("value").alias("product"))
    run = stream_window_counts(products, "product", "arrived_at", "1 minute", f"{base}/out", f"{base}/checkpoint",
                               changes=True)
    return (latest_counts(spark, run.sink, "product")
            .select("window_start", "window_end", "product", F.col("n").cast("bigint").alias("n"))
            .orderBy(F.col("window_start").desc(), "product"))


PRODUCT_WINDOW_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, arrived_at) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, arrived_at) + INTERVAL 1 MINUTE AS window_end,
       value AS product, count(*) AS n
FROM feed_lines WHERE channel = 'products' GROUP BY 1, 2, 3
"""
