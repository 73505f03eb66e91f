"""Structured Streaming jobs over a feed of text lines.

A feed is any streaming DataFrame with a text column (and, for windowed counts, an arrival
timestamp). Jobs write each micro-batch's result under its batch id, overwriting that
folder when a batch is replayed, and keep their progress in a checkpoint folder, so a restart
after a failure neither loses nor double counts lines. Runs here use ``availableNow``
triggers: they process what is present and stop, which suits scheduled jobs and tests; the
same writers work with a processing-time trigger for a long-running stream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER_SEPARATORS = "[ ,]"


def file_line_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*",
                     files_per_batch: int | None = None, fmt: str = "parquet", batch_bytes: int | None = None) -> DataFrame:
    """A stream of the files in ``folder`` whose names match ``file_glob``; new files that
    appear later are picked up by a running query. ``files_per_batch`` or ``batch_bytes``
    bounds a batch; the latter keeps many small files from becoming many batches."""
    reader = spark.readStream.schema(schema).format(fmt).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.load(folder)


def socket_line_stream(spark: SparkSession, host: str, port: int, with_time: bool = True) -> DataFrame:
    """Lines from a TCP text source, stamped with their arrival time when ``with_time``."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", with_time).load())


def rounded_numbers(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row ``value bigint`` per numeric token: lines are split on spaces and commas,
    empty tokens and tokens that are not finite numbers are skipped, and each number is
    rounded half to even."""
    tokens = lines.select(F.explode(F.split(F.col(value), NUMBER_SEPARATORS)).alias("_tok"))
    nums = tokens.where(F.col("_tok") != "").select(F.col("_tok").try_cast("double").alias("_x"))
    finite = nums.where(F.col("_x").isNotNull() & ~F.isnan("_x") & (F.abs("_x") != float("inf")))
    return finite.select(F.bround("_x", 0).try_cast("bigint").alias("value")).where(F.col("value").isNotNull())


@dataclass
class StreamRun:
    """Where a finished run wrote its batches, and how many batches it processed."""

    sink: str
    checkpoint: str
    batches: int


def _run(stream: DataFrame, write_batch, checkpoint: str, output_mode: str = "append",
         name: str | None = None) -> int:
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return len(query.recentProgress)


def _batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch_id={batch_id}"


def stream_batches(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str) -> StreamRun:
    """Write what ``transform`` makes of each micro-batch as ``sink/batch_id=N``, replaced when batch N is replayed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(_batch_folder(sink, batch_id))

    return StreamRun(sink, checkpoint, _run(stream, write, checkpoint))


def stream_batch_counts(numbers: DataFrame, sink: str, checkpoint: str) -> StreamRun:
    """Frequency of each value within each micro-batch (not cumulative), written as
    ``sink/batch_id=N`` and replaced when batch N is replayed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(_batch_folder(sink, batch_id)))

    return StreamRun(sink, checkpoint, _run(numbers, write, checkpoint))


def stream_batch_sums(numbers: DataFrame, sink: str, checkpoint: str) -> StreamRun:
    """Sum and count of the values of each non-empty micro-batch under its batch id; an
    empty batch writes no row."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
         .write.mode("overwrite").parquet(_batch_folder(sink, batch_id)))

    return StreamRun(sink, checkpoint, _run(numbers, write, checkpoint))


def stream_window_counts(stream: DataFrame, key: str, time: str, width: str, sink: str,
                         checkpoint: str, watermark: str | None = None, changes: bool = False) -> StreamRun:
    """Counts per key in tumbling windows of ``width`` on ``time``.

    Without ``watermark`` the aggregate runs in complete mode: every window is kept (its
    state, one row per window and key, lives in the checkpoint) and each batch writes the full
    current result under its batch id, so the newest batch folder is the answer. With
    ``changes`` every window is kept as well, but each batch writes only the windows it changed
    and :func:`latest_counts` assembles the answer, so that a long feed costs no more per batch.

    With ``watermark`` (for example ``"30 minutes"``) the state is bounded: windows older than
    the latest event time minus the watermark are closed and dropped from state, lines arriving
    later than that are discarded, and each batch writes only the windows it changed (update
    mode). :func:`latest_counts` then assembles the answer.
    """
    t = F.col(time)
    if watermark:
        stream = stream.withColumn(time, t.cast("timestamp")).withWatermark(time, watermark)
    counts = (stream.groupBy(F.window(F.col(time), width).alias("w"), F.col(key).alias(key))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(sink, batch_id))

    mode = "update" if watermark or changes else "complete"
    return StreamRun(sink, checkpoint, _run(counts, write, checkpoint, output_mode=mode))


def latest_counts(spark: SparkSession, sink: str, key: str) -> DataFrame:
    """For update-mode window counts: the value written by the highest batch id for each
    (window, key); a grouped aggregate, so no batch is read to the driver."""
    out = spark.read.parquet(sink)
    best = out.groupBy("window_start", "window_end", key).agg(F.max_by("n", "batch_id").alias("n"))
    return best


def latest_batch(spark: SparkSession, sink: str) -> DataFrame:
    """The rows written by the highest batch id under ``sink``."""
    out = spark.read.parquet(sink)
    top = out.agg(F.max("batch_id")).first()[0]
    return out.where(F.col("batch_id") == top).drop("batch_id")
