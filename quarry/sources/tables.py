"""Typed catalog tables with declared keys and constraints, and parallel JDBC scans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path


@dataclass
class TableSpec:
    """A typed table: ordered ``columns`` as (name, SQL type), a primary ``key``, the columns
    declared NOT NULL, and VARCHAR lengths taken from the types."""

    name: str
    columns: Sequence[tuple[str, str]]
    key: str
    not_null: Sequence[str] = field(default_factory=tuple)

    def varchar_lengths(self) -> dict[str, int]:
        out = {}
        for col, typ in self.columns:
            t = typ.strip().lower()
            if t.startswith("varchar(") or t.startswith("char("):
                out[col] = int(t[t.index("(") + 1: t.index(")")])
        return out

    def ddl(self, location: str) -> str:
        cols = []
        for col, typ in self.columns:
            nn = " NOT NULL" if col in self.not_null or col == self.key else ""
            cols.append(f"`{col}` {typ}{nn}")
        return (f"CREATE TABLE {self.name} ({', '.join(cols)}) USING parquet "
                f"LOCATION '{location}' TBLPROPERTIES ('primary_key' = '{self.key}')")


def constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per distinct (key, rule) broken: 'null_key', 'duplicate_key', 'null:<col>'
    for NOT NULL columns and 'too_long:<col>' when a VARCHAR value has more characters than
    its length. Duplicate keys come from a grouped count joined back on the key."""
    key = spec.key
    dup_keys = (df.where(F.col(key).isNotNull()).groupBy(key).count()
                .where(F.col("count") > 1).select(key, F.lit(True).alias("_dup")))
    flagged = df.join(dup_keys, on=key, how="left")
    rules = [F.when(F.col(key).isNull(), F.lit("null_key")),
             F.when(F.col("_dup"), F.lit("duplicate_key"))]
    rules += [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in spec.not_null if c != key]
    rules += [F.when(F.char_length(F.col(c)) > n, F.lit(f"too_long:{c}"))
              for c, n in spec.varchar_lengths().items()]
    return (flagged.select(F.col(key), F.explode(F.array_compact(F.array(*rules))).alias("rule"))
            .distinct())


def load_typed_table(spark: SparkSession, df: DataFrame, spec: TableSpec,
                     location: str | None = None) -> tuple[str, DataFrame]:
    """Create the typed table and append the rows that break no rule.

    Spark does not enforce keys or NOT NULL on file tables, so the rules are checked here
    first; VARCHAR lengths are also enforced by Spark on insert. Returns the table location
    and the violation rows.
    """
    location = location or scratch_path(spark, "tables")
    violations = constraint_violations(df, spec).cache()
    spark.sql(spec.ddl(location))
    bad_keys = violations.select(spec.key).distinct()
    clean = df.join(bad_keys, on=df[spec.key].eqNullSafe(bad_keys[spec.key]), how="left_anti")
    clean.select(*[F.col(c).cast(t if not t.lower().startswith(("varchar", "char")) else "string").alias(c)
                   for c, t in spec.columns]).write.insertInto(spec.name)
    return location, violations


def merge_rows(batch: DataFrame, path: str, part: Column) -> int:
    """Add to the Parquet table at ``path`` the rows of ``batch`` that it does not hold; return their number.

    Rows are equal if all columns are, nulls included. ``part`` is a column expression of date or
    text that divides the table, so that only the parts that the batch falls into are read. As the
    merge only adds missing rows, it can be repeated at will, also after a run that broke off.
    """
    spark = batch.sparkSession
    rows = batch.distinct().withColumn("part", F.coalesce(part.cast("string"), F.lit("none"))).persist()
    columns = batch.columns
    if path_exists(spark, path):
        touched = [r.part for r in rows.select("part").distinct().collect()]
        held = spark.read.schema(rows.schema).parquet(path).where(F.col("part").isin(touched)).alias("held")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in ["part", *columns]]
        new = rows.alias("new").join(held, same, "left_anti")
    else:
        new = rows
    # Written aside first: the table must not change while it is read.
    staged = scratch_path(spark, "merges")
    new.write.parquet(staged)
    added = spark.read.schema(rows.schema).parquet(staged)
    added.write.mode("append").partitionBy("part").parquet(path)
    rows.unpersist()
    return added.count()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Scan a database table over JDBC, split into ``partitions`` ranges of
    ``partition_column`` so executors read in parallel. Credentials come from the caller."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)
