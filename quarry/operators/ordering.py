"""Order-dependent operators: global row indexes, ranks, sliding windows, ordered splits, top-k.

A global index never goes through a single-partition window. Rows are range-partitioned on
the sort key, sorted within each partition, and numbered with the partition-local position
that ``monotonically_increasing_id`` encodes. After a checkpoint (so both passes see the same
partitions), one small count per partition gives each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_rdd_checkpoint_dir

_LOCAL_BITS = 33


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def with_global_index(df: DataFrame, order: Sequence[str | Column], name: str = "row_index",
                      num_partitions: int | None = None) -> DataFrame:
    """Add a zero-based position of each row in the total order ``order``.

    Rows equal on every order key receive consecutive positions in an unspecified order.
    """
    spark = df.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    cols = [_col(c) for c in order]
    n_parts = _partition_count(df, num_partitions)
    ranged = (df.repartitionByRange(n_parts, *cols)
              .sortWithinPartitions(*cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    # One row per non-empty partition: bounded by the partition count, not by the data.
    counts = dict(ranged.groupBy(part.alias("p")).count().collect())
    offsets, running = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return ranged.drop("_mid").withColumn(name, F.lit(None).cast("bigint"))
    offset_arr = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (ranged.withColumn(name, F.get(offset_arr, part.cast("int")) + local)
            .drop("_mid"))


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                name: str = "rank0") -> DataFrame:
    """Zero-based position of each row within its group ``by`` under ``order``.

    Built on :func:`with_global_index`, so a group with a large share of the rows is still
    spread over many tasks.
    """
    indexed = with_global_index(df, [*by, *order], "_gidx")
    starts = indexed.groupBy(*by).agg(F.min("_gidx").alias("_gstart"))
    return (indexed.join(starts, on=list(by), how="inner")
            .withColumn(name, F.col("_gidx") - F.col("_gstart"))
            .drop("_gidx", "_gstart"))


def top_k(df: DataFrame, order: Sequence[str | Column], k: int, by: Sequence[str] | None = None,
          rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, overall or within each group of ``by``.

    Per group, ``row_number() <= k`` is planned as a window group limit, which keeps only k
    rows per group in each partition before the shuffle.
    """
    cols = [_col(c) for c in order]
    if by:
        w = Window.partitionBy(*by).orderBy(*cols)
        return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
    limited = df.orderBy(*cols).limit(k)
    return with_rank_in_small(limited, cols, rank_name)


def with_rank_in_small(df: DataFrame, order: Sequence[Column], rank_name: str) -> DataFrame:
    """Number the rows of an already bounded frame (at most a top-k result)."""
    return df.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def take_rows(df: DataFrame, order: Sequence[tuple[str, bool]], head: int = 0, tail: int = 0,
              positions: Sequence[int] = ()) -> DataFrame:
    """Rows at the head, the tail and chosen zero-based positions of an ordering.

    ``order`` lists ``(column, ascending)`` pairs. Output columns: ``part`` ('head', 'tail',
    'at'), ``position`` and the input columns. Head and tail are bounded top-k sorts; chosen
    positions use the global index.
    """
    fwd = [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]
    rev = [F.col(c).desc_nulls_last() if asc else F.col(c).asc_nulls_first() for c, asc in order]
    pieces = []
    total = df.count()
    if head:
        h = df.orderBy(*fwd).limit(head)
        h = h.withColumn("position", F.row_number().over(Window.orderBy(*fwd)).cast("bigint") - 1)
        pieces.append(h.withColumn("part", F.lit("head")))
    if tail:
        t = df.orderBy(*rev).limit(tail)
        t = t.withColumn("position", F.lit(total).cast("bigint")
                         - F.row_number().over(Window.orderBy(*rev)).cast("bigint"))
        pieces.append(t.withColumn("part", F.lit("tail")))
    wanted = [p for p in positions if 0 <= p < total]
    if wanted:
        idx = with_global_index(df, fwd, "position").where(F.col("position").isin(*wanted))
        pieces.append(idx.withColumn("part", F.lit("at")))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def sliding_sequences(df: DataFrame, key: Sequence[str], order: str, value: str, length: int,
                      out: str = "history") -> DataFrame:
    """Pair each row with the ``length`` previous values of its series, oldest first.

    The first ``length`` rows of a series yield nothing. The window frame is bounded, so each
    task holds at most ``length`` values per row; series are independent partitions.
    """
    w = Window.partitionBy(*key).orderBy(order)
    framed = w.rowsBetween(-length, -1)
    return (df.withColumn(out, F.collect_list(F.col(value)).over(framed))
            .withColumn("_pos", F.row_number().over(w))
            .where(F.col("_pos") > length)
            .drop("_pos"))


def ordered_split(df: DataFrame, key: Sequence[str], order: str, fraction: float,
                  out: str = "is_train") -> DataFrame:
    """The first ``floor(fraction * n)`` rows of each series train, the rest test."""
    w = Window.partitionBy(*key)
    wo = w.orderBy(order)
    n = F.count(F.lit(1)).over(w)
    return df.withColumn(out, F.row_number().over(wo) <= F.floor(F.lit(fraction) * n))


def token_offsets(df: DataFrame, order: str, length: str, batch_size: int) -> DataFrame:
    """Number rows by ``order`` into batches of ``batch_size``; offset = exclusive running sum
    of ``length`` within the batch. Batches are bounded, so each window partition is small."""
    indexed = with_global_index(df, [order], "_row")
    batched = indexed.withColumn("batch", F.floor(F.col("_row") / batch_size).cast("bigint"))
    w = Window.partitionBy("batch").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (batched.withColumn("offset", F.coalesce(F.sum(F.col(length).cast("bigint")).over(w),
                                                     F.lit(0).cast("bigint")))
            .drop("_row"))
