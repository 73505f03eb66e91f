"""Streaming jobs over a folder of feed files: batch results, restarts and windows."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from quarry.plans.feeds import FEED_SCHEMA
from quarry.streaming.lines import file_line_stream, latest_batch, rounded_numbers, stream_batch_counts, \
    stream_batch_sums, stream_window_counts

T0 = datetime.datetime(2024, 3, 4, 0, 0, 0)


def _write_feed(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "line_id": pa.array([r[0] for r in rows], pa.int64()),
        "arrived_at": pa.array([r[1] for r in rows], pa.timestamp("us")),
        "channel": pa.array([r[2] for r in rows], pa.string()),
        "value": pa.array([r[3] for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _feed_files(spark, root, batches, start=0):
    for i, rows in enumerate(batches, start=start):
        _write_feed(os.path.join(root, "in"), f"part{i:03d}", rows)


def test_number_counts_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="quarry-stream-test-")
    first = [(1, T0, "numbers", "1.5,2.5 3"), (2, T0, "numbers", "x -0.5"), (3, T0, "app_log", "INFO 4")]
    second = [(4, T0, "numbers", "2,2"), (5, T0, "numbers", "")]
    third = [(6, T0, "numbers", "9.5")]
    _feed_files(spark, root, [first, second])

    def run():
        lines = file_line_stream(spark, os.path.join(root, "in"), FEED_SCHEMA, "*.parquet", 1, fmt="parquet")
        nums = rounded_numbers(lines.where(F.col("channel") == "numbers"))
        return stream_batch_counts(nums, f"{root}/out", f"{root}/checkpoint")

    run()
    _feed_files(spark, root, [third], start=2)  # a new file arrives after the first run
    run()
    totals = {r["value"]: r["n"] for r in
              spark.read.parquet(f"{root}/out").groupBy("value").agg(F.sum("n").alias("n")).collect()}
    # 1.5 -> 2, 2.5 -> 2, 3, -0.5 -> 0, 2, 2, 9.5 -> 10; "x" and "" are skipped.
    assert totals == {2: 4, 3: 1, 0: 1, 10: 1}


def test_batch_sums_skip_empty_batches(spark):
    root = tempfile.mkdtemp(prefix="quarry-stream-test-")
    _feed_files(spark, root, [[(1, T0, "numbers", "1 2")], [(2, T0, "numbers", "bad")], [(3, T0, "numbers", "4")]])
    lines = file_line_stream(spark, os.path.join(root, "in"), FEED_SCHEMA, "*.parquet", 1)
    stream_batch_sums(rounded_numbers(lines), f"{root}/out", f"{root}/checkpoint")
    rows = sorted((r["total"], r["n"]) for r in spark.read.parquet(f"{root}/out").collect())
    assert rows == [(3, 2), (4, 1)]


def test_window_counts_keep_late_lines(spark):
    root = tempfile.mkdtemp(prefix="quarry-stream-test-")
    m = datetime.timedelta(minutes=1)
    _feed_files(spark, root, [
        [(1, T0 + 5 * m, "products", "Cup"), (2, T0 + 5 * m, "products", "cup ")],
        [(3, T0 + 6 * m, "products", "Cup"), (4, T0 + 5 * m + datetime.timedelta(seconds=59), "products", "Cup")],
        [(5, T0, "products", "Cup")],  # arrives late, stamped 5 minutes earlier
    ])
    lines = file_line_stream(spark, os.path.join(root, "in"), FEED_SCHEMA, "*.parquet", 1)
    products = lines.select("arrived_at", F.col("value").alias("product"))
    run = stream_window_counts(products, "product", "arrived_at", "1 minute", f"{root}/out", f"{root}/checkpoint")
    got = {(r["window_start"], r["product"]): r["n"] for r in latest_batch(spark, run.sink).collect()}
    assert got == {(T0 + 5 * m, "Cup"): 2, (T0 + 5 * m, "cup "): 1, (T0 + 6 * m, "Cup"): 1, (T0, "Cup"): 1}


def test_window_counts_with_watermark_bound_state(spark):
    from quarry.streaming.lines import latest_counts
    root = tempfile.mkdtemp(prefix="quarry-stream-test-")
    m = datetime.timedelta(minutes=1)
    batches = [
        [(1, T0 + 5 * m, "products", "Cup"), (2, T0 + 5 * m, "products", "Cup")],
        [(3, T0 + 90 * m, "products", "Cup")],   # moves the watermark past minute 5
        [(4, T0 + 5 * m, "products", "Cup"), (5, T0 + 89 * m, "products", "Cup")],  # the first is too late
    ]
    for i, rows in enumerate(batches):
        # Each file arrives after the previous run stopped; the checkpoint carries the state.
        _feed_files(spark, root, [rows], start=i)
        lines = file_line_stream(spark, os.path.join(root, "in"), FEED_SCHEMA, "*.parquet", 1)
        products = lines.select("arrived_at", F.col("value").alias("product"))
        run = stream_window_counts(products, "product", "arrived_at", "1 minute", f"{root}/out",
                                   f"{root}/checkpoint", watermark="30 minutes")
    got = {(r["window_start"].replace(tzinfo=None), r["product"]): r["n"]
           for r in latest_counts(spark, run.sink, "product").collect()}
    assert got == {(T0 + 5 * m, "Cup"): 2, (T0 + 90 * m, "Cup"): 1, (T0 + 89 * m, "Cup"): 1}


def test_feed_of_part_files_equals_one_file(spark, sf001, tmp_path):
    from quarry.plans import feeds
    from quarry.session import read_table

    read_table(spark, sf001, "feed_lines").repartition(3).write.parquet(f"{tmp_path}/feed_lines.parquet")
    assert feeds.number_stream_total(spark, str(tmp_path)).collect() == feeds.number_stream_total(spark, sf001).collect()


def test_many_small_feed_files_make_few_batches(spark, sf001, tmp_path):
    from quarry.plans import feeds
    from quarry.session import read_table

    read_table(spark, sf001, "feed_lines").repartition(6).write.parquet(f"{tmp_path}/in/feed_lines.parquet")
    got = feeds.product_window_counts(spark, f"{tmp_path}/in", run_dir=f"{tmp_path}/run").collect()
    assert got == feeds.product_window_counts(spark, sf001).collect()
    assert len(os.listdir(f"{tmp_path}/run/checkpoint/commits")) <= 4  # each with its checksum file
