"""Captured pages judged by block lists as they stood when each page was fetched.

Lists change: an entry is added on one day and removed on another. Its changes become intervals
of validity, and every capture is joined as of its own day, so a page isn't judged by entries
that came later or had already gone. All of this is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host of an absolute URL in lower case, without user name, port and final dot; else empty."""
    return F.rtrim(F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit("."))


def listed_names(url: Column) -> Column:
    """Names under which a list can hold a URL: its host, all domains above it, and the page itself
    as host and path. Null and relative URLs have none."""
    labels = F.split(url_host(url), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*(/[^?#]*)", 1)
    names = F.concat(domains, F.when(F.length(path) > 1, F.array(F.concat(url_host(url), path))).otherwise(
        F.array().cast("array<string>")))
    return F.when(url_host(url) != "", F.array_distinct(names))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(name, list, since, until) from changes (name, list, day, listed); open intervals end in null.

    Of changes on one day an addition wins. Changes that are null in any column are ignored, and
    names are compared in lower case up to the first slash.
    """
    host = F.lower(F.substring_index("name", "/", 1))
    name = F.concat(host, F.substring(F.col("name"), F.length(host) + 1, F.length("name")))
    # One row for each entry and day, however often a change is reported.
    daily = changes.dropna(subset=["name", "list", "day", "listed"]).groupBy(
        name.alias("name"), "list", F.col("day").cast("date").alias("since")).agg(F.max("listed").alias("listed"))
    later = F.lead("since").over(Window.partitionBy("name", "list").orderBy("since"))
    return daily.withColumn("until", later).where("listed").drop("listed")


def match_lists(captures: DataFrame, changes: DataFrame, url: str = "url", fetched: str = "fetched",
                name: str = "lists") -> DataFrame:
    """Add the sorted array ``name`` of lists that held each capture's URL on the day it was fetched.

    Captures without a usable URL or day, and those on no list, get an empty array. Rows stay as
    they are, repeated ones too; an existing column ``name`` is replaced.
    """
    day = F.col(fetched).cast("date")
    # Each URL is judged once a day, so a page captured very often is one row from here on.
    asked = captures.select(F.col(url).alias("_url"), day.alias("_day")).dropna().distinct()
    active = (F.col("_day") >= F.col("since")) & (F.col("until").isNull() | (F.col("_day") < F.col("until")))
    found = (asked.withColumn("_name", F.explode(listed_names(F.col("_url"))))
             .join(validity_intervals(changes), (F.col("_name") == F.col("name")) & active)
             .groupBy("_url", "_day").agg(F.array_sort(F.collect_set("list")).alias("_lists")))
    return (captures.join(found, (F.col(url) == F.col("_url")) & (day == F.col("_day")), "left")
            .withColumn(name, F.coalesce("_lists", F.array().cast("array<string>"))).drop("_url", "_day", "_lists"))
