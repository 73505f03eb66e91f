"""Profiling and grouped summaries. Every statistic of a table comes from one aggregate pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.quantiles import exact_quantiles

_TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _present(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _kind(dt: T.DataType) -> str:
    if isinstance(dt, T.StringType):
        return "nominal"
    if isinstance(dt, _NUMERIC):
        return "continuous"
    if isinstance(dt, _TEMPORAL):
        return "temporal"
    return "other"


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: position, name, type name, table row count, non-null count and kind."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(_present(df, f.name)).alias(f"_p{i}") for i, f in enumerate(fields)])
    meta = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.lit(_kind(f.dataType)).alias("kind"),
                              F.col(f"_p{i}").alias("n_present"))
                     for i, f in enumerate(fields)])
    return (counts.select(F.col("_rows").alias("n_rows"), F.inline(meta))
            .select("position", "column_name", "data_type", "n_rows", "n_present", "kind"))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: missing (null, or NaN in floating columns) and present counts."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(~_present(df, f.name)).alias(f"_m{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
                     for i, f in enumerate(fields)])
    return (counts.select("_rows", F.inline(rows))
            .select("column_name", "n_missing", (F.col("_rows") - F.col("n_missing")).alias("n_present")))


def to_long(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), value_type: str = "double",
            name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into (ids..., column_name, value) rows."""
    cast = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in cols])
    return cast.unpivot(list(ids), list(cols), name, value)


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (linear interpolation) and max per
    (group, column), over non-null values."""
    long = to_long(df, cols, by).where(F.col("value").isNotNull() & ~F.isnan("value"))
    keys = [*by, "column_name"]
    moments = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=keys).drop("n")
    return (moments.join(quart, on=keys, how="left")
            .select(*keys, "n", "mean", "sd", "min", F.col("q0").alias("q1"),
                    F.col("q1").alias("median"), F.col("q2").alias("q3"), "max"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value of each column (values compared as text)."""
    long = to_long(df, cols, value_type="string")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value") \
        .agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct non-null count and whether a null occurs, per column."""
    agg = df.agg(*[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("n_distinct"),
                              F.col(f"_n{i}").alias("has_null")) for i, c in enumerate(cols)])
    return agg.select(F.inline(rows))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column, missing included."""
    return df.select(col).distinct()


def group_aggregate(df: DataFrame, by: str, value: str, levels: Sequence | None = None,
                    prefix: str = "") -> DataFrame:
    """Count, sum and mean of ``value`` per group; null keys dropped; declared but empty
    levels kept with count 0, sum 0 and a null mean."""
    agg = (df.where(F.col(by).isNotNull()).groupBy(by)
           .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias(f"total{prefix}"),
                F.avg(value).alias(f"mean{prefix}")))
    if levels is None:
        return agg
    spark = df.sparkSession
    lv = spark.createDataFrame([(x,) for x in levels], [by])
    return (lv.join(agg, on=by, how="left")
            .select(by, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce(f"total{prefix}", F.lit(0)).alias(f"total{prefix}"), f"mean{prefix}"))


def group_shares(df: DataFrame, by: str, outcome: str, target) -> DataFrame:
    """Share of each outcome within its group; ``is_top`` marks the group whose share of
    ``target`` is highest (smallest group on ties). Windows run over the small count table."""
    counts = df.groupBy(by, outcome).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(by)
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(w))
    tshare = shares.where(F.col(outcome) == F.lit(target)).select(by, F.col("share").alias("_ts"))
    top = tshare.orderBy(F.col("_ts").desc(), F.col(by).asc()).limit(1).select(F.col(by).alias("_top"))
    return (shares.join(top, on=F.col(by) == F.col("_top"), how="left")
            .withColumn("is_top", F.col("_top").isNotNull()).drop("_top"))


def crosstab(df: DataFrame, row: str, col: str, row_levels: Sequence, col_levels: Sequence) -> DataFrame:
    """Zero-filled counts over all (row level, column level) pairs and their share of all
    input rows (rows outside the levels still count in the denominator)."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(r, c) for r in row_levels for c in col_levels], [row, col])
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("n")).cache()
    # The denominator is one number: the sum of the (small) count table.
    total = counts.agg(F.sum("n")).first()[0] or 0
    # Restricted to the declared levels, the count table has at most |grid| rows.
    in_grid = counts.where(F.col(row).isin(*row_levels) & F.col(col).isin(*col_levels))
    return (grid.join(F.broadcast(in_grid), on=[row, col], how="left")
            .select(row, col, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.try_divide(F.coalesce("n", F.lit(0)), F.lit(total)).cast("double").alias("share")))


def severity_counts(lines: DataFrame, value: str, levels: Sequence[str]) -> DataFrame:
    """Count lines by their first space-separated token when it is one of ``levels``
    (case-sensitive, nothing trimmed); absent levels give no row."""
    token = F.substring_index(F.col(value), " ", 1)
    return (lines.select(token.alias("level")).where(F.col("level").isin(*levels))
            .groupBy("level").agg(F.count(F.lit(1)).alias("n")))
