"""Show ratings: score events of members for shows, with member profiles and the catalogue.

Tables: ``scores`` (largest; user_id, show_id, rating, rated_at; show 1 and member 1 are hot
keys and rows repeat), ``shows`` and ``members`` (dimension tables, one row per key).
Aggregations run on scores before any join, so hot keys are combined map-side; dimensions are
broadcast only after their row count is checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import impute_mean
from quarry.operators.features import fit_scaler, label_encode, stable_hash
from quarry.operators.neighbors import blocked_top_k, set_overlaps
from quarry.operators.ordering import take_rows, top_k
from quarry.operators.profile import distinct_counts, group_aggregate, profile_schema
from quarry.operators.regression import moments, ols
from quarry.operators.relational import (broadcast_if_small, duplicate_count, enrich_join, frequency_filter,
                                         latest_per_key, set_difference)
from quarry.session import ensure_rdd_checkpoint_dir, read_table, scratch_path
from quarry.sources.tables import TableSpec, load_typed_table
from quarry.functions.numeric import clamp

ACTIVITY = ["days_watched", "mean_score", "watching", "completed", "on_hold", "dropped", "plan_to_watch",
            "rewatched", "episodes_watched"]
SHOW_FEATURES = ["members", "favorites", "popularity"]
# Declared show types, including those that may have no shows yet.
SHOW_TYPES = ["TV", "Movie", "OVA", "ONA", "Special", "Music", "TV Special"]
POPULAR_SHOW_ROWS = 500
ACTIVE_MEMBER_ROWS = 100
SEED = 42


def _scores(spark, root):
    return read_table(spark, root, "scores")


def _shows(spark, root):
    return read_table(spark, root, "shows")


def _members(spark, root):
    return read_table(spark, root, "members")


def is_rating(col: str = "rating"):
    return F.col(col).between(1, 10)


def show_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per scored show: rows, distinct members, real ratings (1-10), their mean and sample
    deviation, and the show's name. Scores are aggregated before the join."""
    s = _scores(spark, root)
    r = F.when(is_rating(), F.col("rating").cast("double"))
    agg = s.groupBy("show_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_members"),
                                   F.count(r).alias("n_rated"), F.avg(r).alias("mean_rating"),
                                   F.stddev_samp(r).alias("sd_rating"))
    names = broadcast_if_small(_shows(spark, root).select("show_id", "name"))
    return agg.join(names, on="show_id").select("show_id", "name", "n_rows", "n_members", "n_rated",
                                                "mean_rating", "sd_rating")


SHOW_RATING_STATS_SQL = """
SELECT s.show_id, any_value(sh.name) AS name, count(*) AS n_rows, count(DISTINCT s.user_id) AS n_members,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS n_rated,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 10) AS mean_rating,
       stddev_samp(rating) FILTER (WHERE rating BETWEEN 1 AND 10) AS sd_rating
FROM scores s JOIN shows sh USING (show_id) GROUP BY s.show_id
"""


def current_pairs(scores: DataFrame) -> DataFrame:
    """One row per (user_id, show_id): the latest event wins, then the larger rating (a null
    rating loses); n_events counts the pair's rows. A hash aggregate, not a window."""
    order = [F.col("rated_at"), F.col("rating").isNotNull(), F.col("rating")]
    return latest_per_key(scores, ["user_id", "show_id"], order, ["rating", "rated_at"], "n_events")


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """Current score per member and show, for recommender training."""
    return current_pairs(_scores(spark, root)).select("user_id", "show_id", "rating", "rated_at", "n_events")


CURRENT_SCORES_SQL = """
SELECT user_id, show_id, rating, rated_at, n_events FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, show_id ORDER BY rated_at DESC, rating DESC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY user_id, show_id) AS n_events
  FROM scores) WHERE r = 1
"""


def _scalar_stats(df: DataFrame, col: str):
    return df.agg(F.avg(F.col(col).cast("double")), F.stddev_samp(F.col(col).cast("double"))).first()


def member_activity_features(spark: SparkSession, root: str) -> DataFrame:
    """Per member with current scores: pair counts, mean real rating, first and last time, and
    the z-score of completed shows against all members."""
    pairs = current_pairs(_scores(spark, root))
    r = F.when(is_rating(), F.col("rating").cast("double"))
    per = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_shows"), F.count(r).alias("n_rated"),
                                       F.avg(r).alias("mean_rating"), F.min("rated_at").alias("first_at"),
                                       F.max("rated_at").alias("last_at"))
    members = _members(spark, root)
    mean, sd = _scalar_stats(members, "completed")
    z = (F.col("completed").cast("double") - F.lit(mean)) / F.lit(sd) if sd else F.lit(None).cast("double")
    prof = members.select("user_id", z.alias("z_completed"))
    return per.join(prof, on="user_id").select("user_id", "n_shows", "n_rated", "mean_rating", "first_at",
                                               "last_at", "z_completed")


MEMBER_ACTIVITY_FEATURES_SQL = """
WITH c AS (SELECT user_id, show_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, show_id ORDER BY rated_at DESC, rating DESC NULLS LAST) AS r
  FROM scores) WHERE r = 1),
p AS (SELECT user_id, count(*) AS n_shows, count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS n_rated,
             avg(rating) FILTER (WHERE rating BETWEEN 1 AND 10) AS mean_rating, min(rated_at) AS first_at,
             max(rated_at) AS last_at FROM c GROUP BY user_id),
z AS (SELECT avg(completed) AS m, stddev_samp(completed) AS s FROM members)
SELECT p.user_id, n_shows, n_rated, mean_rating, first_at, last_at, (m.completed - z.m) / z.s AS z_completed
FROM p JOIN members m USING (user_id), z
"""


def show_audience_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct members per show from mergeable HyperLogLog++ sketches (relative
    standard deviation ``rsd``); partial sketches combine map-side, so the hot show costs no
    more than any other."""
    return _scores(spark, root).groupBy("show_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_members"))


def unscored_members(spark: SparkSession, root: str) -> DataFrame:
    """Members with no score row at all."""
    return set_difference(_members(spark, root), _scores(spark, root), "user_id")


UNSCORED_MEMBERS_SQL = """
SELECT DISTINCT user_id FROM members WHERE user_id NOT IN (SELECT user_id FROM scores WHERE user_id IS NOT NULL)
"""

MEMBER_TABLE = [
    ("user_id", "BIGINT"), ("username", "VARCHAR(20)"), ("gender", "VARCHAR(10)"), ("birthday", "DATE"),
    ("location", "VARCHAR(30)"), ("joined", "TIMESTAMP_NTZ"), ("days_watched", "DOUBLE"), ("mean_score", "DOUBLE"),
    ("watching", "BIGINT"), ("completed", "BIGINT"), ("on_hold", "BIGINT"), ("dropped", "BIGINT"),
    ("plan_to_watch", "BIGINT"), ("rewatched", "BIGINT"), ("episodes_watched", "BIGINT"),
]


def member_table_load(spark: SparkSession, root: str, table_name: str | None = None) -> DataFrame:
    """Load members into a typed table (key user_id; username and joined NOT NULL; VARCHAR
    lengths) and return the rows that break a rule; clean rows are appended."""
    name = table_name or f"members_typed_{scratch_path(spark, 'x').rsplit('/', 1)[-1][:12]}"
    spec = TableSpec(name, MEMBER_TABLE, key="user_id", not_null=["username", "joined"])
    _, violations = load_typed_table(spark, _members(spark, root), spec)
    return violations.select("user_id", "rule")


MEMBER_TABLE_LOAD_SQL = """
WITH d AS (SELECT user_id FROM members WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
SELECT DISTINCT user_id, rule FROM (
  SELECT user_id, 'null_key' AS rule FROM members WHERE user_id IS NULL
  UNION ALL SELECT user_id, 'duplicate_key' FROM members WHERE user_id IN (SELECT user_id FROM d)
  UNION ALL SELECT user_id, 'null:username' FROM members WHERE username IS NULL
  UNION ALL SELECT user_id, 'null:joined' FROM members WHERE joined IS NULL
  UNION ALL SELECT user_id, 'too_long:username' FROM members WHERE length(username) > 20
  UNION ALL SELECT user_id, 'too_long:gender' FROM members WHERE length(gender) > 10
  UNION ALL SELECT user_id, 'too_long:location' FROM members WHERE length(location) > 30)
"""


def score_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Repeated score rows: whole-row repeats and repeated member-show pairs."""
    s = _scores(spark, root)
    whole = duplicate_count(s).select(F.lit("all_columns").alias("column_set"), "n_duplicates")
    pairs = duplicate_count(s, ["user_id", "show_id"]).select(F.lit("user_show").alias("column_set"), "n_duplicates")
    return whole.unionByName(pairs)


SCORE_DUPLICATE_COUNT_SQL = """
SELECT 'all_columns' AS column_set, (SELECT count(*) FROM scores) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scores)) AS n_duplicates
UNION ALL
SELECT 'user_show', (SELECT count(*) FROM scores) - (SELECT count(*) FROM (SELECT DISTINCT user_id, show_id FROM scores))
"""


def score_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-null counts and null presence of the score columns."""
    return distinct_counts(_scores(spark, root), ["user_id", "show_id", "rating", "rated_at"])


SCORE_DISTINCT_COUNTS_SQL = """
SELECT 'user_id' AS column_name, count(DISTINCT user_id) AS n_distinct, bool_or(user_id IS NULL) AS has_null FROM scores
UNION ALL SELECT 'show_id', count(DISTINCT show_id), bool_or(show_id IS NULL) FROM scores
UNION ALL SELECT 'rating', count(DISTINCT rating), bool_or(rating IS NULL) FROM scores
UNION ALL SELECT 'rated_at', count(DISTINCT rated_at), bool_or(rated_at IS NULL) FROM scores
"""


def distinct_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The distinct rating values, null included."""
    return _scores(spark, root).select("rating").distinct()


def member_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense member indexes by falling number of score rows, then user_id."""
    idx = label_encode(_scores(spark, root), "user_id", by_frequency=True, name="user_index")
    return idx.select("user_id", "n", "user_index")


MEMBER_INDEX_SQL = """
SELECT user_id, n, row_number() OVER (ORDER BY n DESC, user_id) - 1 AS user_index
FROM (SELECT user_id, count(*) AS n FROM scores GROUP BY user_id)
"""


def genre_tags(shows: DataFrame) -> DataFrame:
    """Trimmed non-empty genre tags per show, repeats kept: (show_id, genre)."""
    tags = F.filter(F.transform(F.split("genres", ","), lambda t: F.trim(t)), lambda t: t != F.lit(""))
    return shows.select("show_id", F.explode(tags).alias("genre"))


def genre_top_counts(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """For every show, its count of each of the k most frequent genre tags (0 if absent).

    The top tags are a bounded list (k entries) applied to each show as literals."""
    shows = _shows(spark, root)
    freq = genre_tags(shows).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    top = [r["genre"] for r in freq.orderBy(F.col("n").desc(), F.col("genre").asc()).limit(k).collect()]
    if not top:
        return shows.select("show_id", F.lit(None).cast("string").alias("genre"), F.lit(0).alias("n")).limit(0)
    tags = F.coalesce(F.transform(F.split("genres", ","), lambda t: F.trim(t)), F.array().cast("array<string>"))

    def occurrences(genre: str):
        return F.size(F.filter(tags, lambda t: t == F.lit(genre))).cast("int")

    per = F.array(*[F.struct(F.lit(g).alias("genre"), occurrences(g).alias("n")) for g in top])
    return shows.select("show_id", F.inline(per))


GENRE_TOP_COUNTS_SQL = """
WITH t AS (SELECT show_id, trim(g) AS genre FROM (SELECT show_id, unnest(string_split(genres, ',')) AS g FROM shows)
           WHERE trim(g) <> ''),
top AS (SELECT genre FROM t GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 15),
c AS (SELECT show_id, genre, count(*) AS n FROM t GROUP BY show_id, genre)
SELECT s.show_id, top.genre, CAST(coalesce(c.n, 0) AS INTEGER) AS n
FROM shows s, top LEFT JOIN c ON c.show_id = s.show_id AND c.genre = top.genre
"""


def show_positions(spark: SparkSession, root: str) -> DataFrame:
    """Head, tail and chosen positions (100 and 1000) of shows ordered by popularity."""
    shows = _shows(spark, root).select("show_id", "popularity")
    out = take_rows(shows, [("popularity", True), ("show_id", True)], head=10, tail=10, positions=[100, 1000])
    return out.select("part", F.col("position").cast("bigint"), "show_id", "popularity")


SHOW_POSITIONS_SQL = """
WITH o AS (SELECT show_id, popularity, row_number() OVER (ORDER BY popularity, show_id) - 1 AS position,
                  count(*) OVER () AS n FROM shows)
SELECT 'head' AS part, position, show_id, popularity FROM o WHERE position < 10
UNION ALL SELECT 'tail', position, show_id, popularity FROM o WHERE position >= n - 10
UNION ALL SELECT 'at', position, show_id, popularity FROM o WHERE position IN (100, 1000)
"""


def top_shows_by_type(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five shows with the most members in each show type (null type is a group)."""
    out = top_k(_shows(spark, root), [F.col("members").desc(), F.col("show_id").asc()], k, by=["show_type"])
    return out.select("show_type", F.col("rank").cast("int"), "show_id", "name", "members")


TOP_SHOWS_BY_TYPE_SQL = """
SELECT show_type, CAST(rank AS INTEGER) AS rank, show_id, name, members FROM (
  SELECT *, row_number() OVER (PARTITION BY show_type ORDER BY members DESC, show_id) AS rank FROM shows)
WHERE rank <= 5
"""


def show_type_members(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and mean members per declared show type, empty types kept."""
    out = group_aggregate(_shows(spark, root), "show_type", "members", levels=SHOW_TYPES, prefix="_members")
    return out.select("show_type", "n", F.col("total_members").cast("bigint"), F.col("mean_members"))


SHOW_TYPE_MEMBERS_SQL = """
WITH lv(show_type) AS (VALUES ('TV'), ('Movie'), ('OVA'), ('ONA'), ('Special'), ('Music'), ('TV Special'))
SELECT lv.show_type, count(s.show_id) AS n, CAST(coalesce(sum(s.members), 0) AS BIGINT) AS total_members,
       avg(s.members) AS mean_members
FROM lv LEFT JOIN shows s ON s.show_type = lv.show_type GROUP BY lv.show_type
"""


def member_mean_impute(spark: SparkSession, root: str) -> DataFrame:
    """Activity measures with nulls replaced by column means, and the count of filled cells."""
    out = impute_mean(_members(spark, root), ACTIVITY, flag_count="n_filled")
    return out.select("user_id", *ACTIVITY, F.col("n_filled").cast("int"))


MEMBER_MEAN_IMPUTE_SQL = "SELECT user_id, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), (SELECT avg({c}) FROM members)) AS {c}" for c in ACTIVITY
) + ", CAST(" + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in ACTIVITY) + " AS INTEGER) AS n_filled FROM members"


def member_profile(spark: SparkSession, root: str) -> DataFrame:
    """Schema profile of member profiles."""
    return profile_schema(_members(spark, root))


def scored_show_details(spark: SparkSession, root: str) -> DataFrame:
    """Every score with member and show attributes through chained inner joins."""
    s = _scores(spark, root)
    m = _members(spark, root).select("user_id", "username", "gender")
    sh = _shows(spark, root).select("show_id", "name", "genres", "show_type")
    return enrich_join(s, [(m, "user_id"), (sh, "show_id")]).select(
        "user_id", "show_id", "rating", "rated_at", "username", "gender", "name", "genres", "show_type")


SCORED_SHOW_DETAILS_SQL = """
SELECT s.user_id, s.show_id, s.rating, s.rated_at, m.username, m.gender, sh.name, sh.genres, sh.show_type
FROM scores s JOIN members m USING (user_id) JOIN shows sh USING (show_id)
"""


def filtered_scores(spark: SparkSession, root: str, show_rows: int = POPULAR_SHOW_ROWS,
                    member_rows: int = ACTIVE_MEMBER_ROWS) -> DataFrame:
    joined = enrich_join(_scores(spark, root), [(_members(spark, root).select("user_id"), "user_id"),
                                                (_shows(spark, root).select("show_id"), "show_id")])
    return frequency_filter(joined, [("show_id", show_rows), ("user_id", member_rows)]) \
        .select("user_id", "show_id", "rating", "rated_at")


def show_score_filter(spark: SparkSession, root: str) -> DataFrame:
    """Score rows of shows with more than 500 rows, then of members with more than 100 of the
    remaining rows (each step once, in that order)."""
    return filtered_scores(spark, root)


SHOW_SCORE_FILTER_SQL = """
WITH j AS (SELECT s.* FROM scores s JOIN members USING (user_id) JOIN shows USING (show_id)),
a AS (SELECT * FROM j WHERE show_id IN (SELECT show_id FROM j GROUP BY show_id HAVING count(*) > 500))
SELECT user_id, show_id, rating, rated_at FROM a
WHERE user_id IN (SELECT user_id FROM a GROUP BY user_id HAVING count(*) > 100)
"""


def similar_shows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every show, the ``k`` others whose audiences overlap most with its own (shared over joint members)."""
    seen = _scores(spark, root).select("user_id", "show_id").distinct()
    sizes = broadcast_if_small(seen.groupBy("show_id").agg(F.count(F.lit(1)).alias("size")))
    other_sizes = broadcast_if_small(sizes.select(F.col("show_id").alias("similar_id"), F.col("size").alias("other")))
    common = set_overlaps(seen, "user_id", "show_id")
    both = common.select(F.inline(F.array(F.struct(F.col("a").alias("show_id"), F.col("b").alias("similar_id"), "n_common"),
                                          F.struct(F.col("b").alias("show_id"), F.col("a").alias("similar_id"), "n_common"))))
    sized = (both.join(sizes, "show_id").join(other_sizes, "similar_id")
             .withColumn("similarity", F.col("n_common") / (F.col("size") + F.col("other") - F.col("n_common"))))
    best = top_k(sized, [F.desc("similarity"), F.asc("similar_id")], k, by=["show_id"])
    names = _shows(spark, root).select(F.col("show_id").alias("similar_id"), "name")
    return best.join(names, "similar_id", "left").select("show_id", "rank", "similar_id", "name", "n_common", "similarity")


SIMILAR_SHOWS_SQL = """
WITH p AS (SELECT DISTINCT user_id, show_id FROM scores), z AS (SELECT show_id, count(*) AS n FROM p GROUP BY show_id),
c AS (SELECT a.show_id, b.show_id AS similar_id, count(*) AS n_common FROM p a JOIN p b ON a.user_id = b.user_id AND a.show_id <> b.show_id
      GROUP BY ALL),
s AS (SELECT c.*, n_common / (x.n + y.n - n_common) AS similarity FROM c JOIN z x ON x.show_id = c.show_id JOIN z y ON y.show_id = similar_id),
r AS (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY similarity DESC, similar_id) AS rank FROM s)
SELECT r.show_id, CAST(rank AS INTEGER) AS rank, similar_id, name, n_common, similarity
FROM r LEFT JOIN shows ON shows.show_id = similar_id WHERE rank <= 10
"""

TRAINING_RATIOS = {
    "total_entries": "watching + completed + on_hold + dropped + plan_to_watch",
    "completion_rate": "completed / (watching + completed + on_hold + dropped + plan_to_watch + 1)",
    "watch_intensity": "episodes_watched / (days_watched + 1)",
}
TRAINING_MEASURES = [*ACTIVITY, "total_entries", "popularity", "favorites", "members", "completion_rate", "watch_intensity"]


@dataclass
class TrainingEncoders:
    """What turns new rating rows into the features of earlier ones: id numbers, fill values and scales."""

    users: DataFrame
    shows: DataFrame
    fills: dict
    scales: dict

    def save(self, path: str) -> None:
        self.users.write.parquet(f"{path}/users")
        self.shows.write.parquet(f"{path}/shows")
        rows = [(kind, name, *values) for kind, table in (("fill", self.fills), ("scale", self.scales)) for name, values in table.items()]
        self.users.sparkSession.createDataFrame(rows, "kind string, name string, mean double, sd double").write.parquet(f"{path}/measures")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainingEncoders:
        rows = spark.read.parquet(f"{path}/measures").collect()
        tables = [{r.name: (r["mean"], r.sd) for r in rows if r.kind == kind} for kind in ("fill", "scale")]
        return cls(spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/shows"), *tables)


def _rating_measures(rows: DataFrame, fills: dict, genres: int) -> DataFrame:
    """Rows with gaps filled, ratios added and one column per genre position."""
    filled = rows.withColumns({c: F.coalesce(c, F.lit(mean)) for c, (mean, _) in fills.items()})
    return filled.withColumns({c: F.expr(e) for c, e in TRAINING_RATIOS.items()} | {f"genre_{g}": F.get("counts", F.lit(g)) for g in range(genres)})


def rating_training_table(spark: SparkSession, root: str, show_rows: int = POPULAR_SHOW_ROWS,
                          member_rows: int = ACTIVE_MEMBER_ROWS) -> DataFrame:
    """Filtered ratings with standardised member, show and genre features and dense ids.

    The id numbers, fill values and scales are saved and loaded again before they are applied, as
    for rows that come later.
    """
    plain = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
    counts = genre_top_counts(spark, root).groupBy("show_id", "genre").agg(F.max("n").alias("n"))
    tags = genre_tags(_shows(spark, root)).groupBy("genre").agg(F.count(F.lit(1)).alias("total"))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("total")).alias("order"), "genre", F.col("n").cast("double").alias("n"))))
    genres = counts.join(tags, "genre").groupBy("show_id").agg(F.transform(ordered, lambda g: g["n"]).alias("counts"))
    members = _members(spark, root).select("user_id", *map(plain, ACTIVITY))
    shows = _shows(spark, root).select("show_id", *map(plain, SHOW_FEATURES)).join(genres, "show_id", "left")
    rows = enrich_join(filtered_scores(spark, root, show_rows, member_rows).where(is_rating()).select("user_id", "show_id", "rating"),
                       [(members, "user_id"), (shows, "show_id")]).persist()
    sizes = rows.agg(F.coalesce(F.max(F.size("counts")), F.lit(0))).first()[0]

    def parameters(df: DataFrame, columns: list[str]) -> dict:
        return {r.column_name: (r["mean"], r.sd) for r in fit_scaler(df, columns, ddof=0).collect()}

    raw = [*ACTIVITY, *SHOW_FEATURES]
    scaled = [*raw, *TRAINING_RATIOS, *[f"genre_{g}" for g in range(sizes)]]
    fills = parameters(rows, raw)
    path = scratch_path(spark, "encoders")
    TrainingEncoders(label_encode(rows, "user_id", by_frequency=False, name="user_index").select("user_id", "user_index"),
                     label_encode(rows, "show_id", by_frequency=False, name="show_index").select("show_id", "show_index"),
                     fills, parameters(_rating_measures(rows, fills, sizes), scaled)).save(path)
    encoders = TrainingEncoders.load(spark, path)

    def scale(name: str):
        mean, sd = encoders.scales[name]
        return (F.col(name) - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)

    coded = enrich_join(_rating_measures(rows, encoders.fills, sizes), [(encoders.users, "user_id"), (encoders.shows, "show_id")])
    return coded.select("user_id", "show_id", "user_index", "show_index", "rating",
                        *[scale(c).alias(c) for c in TRAINING_MEASURES],
                        F.array(*[scale(f"genre_{g}") for g in range(sizes)]).cast("array<double>").alias("genre_counts"))


def _training_sql() -> str:
    raw = [*ACTIVITY, *SHOW_FEATURES]
    z = lambda c: f"coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0), 0.0)"
    return f"""
WITH f AS ({SHOW_SCORE_FILTER_SQL}),
g AS (SELECT show_id, list(CAST(n AS DOUBLE) ORDER BY total DESC, genre) AS counts
      FROM ({GENRE_TOP_COUNTS_SQL}) JOIN (SELECT trim(g) AS genre, count(*) AS total FROM (SELECT unnest(string_split(genres, ',')) AS g FROM shows)
                                          GROUP BY ALL) USING (genre) GROUP BY show_id),
j AS (SELECT f.user_id, f.show_id, f.rating, g.counts, {", ".join(f"CAST(m.{c} AS DOUBLE) AS {c}" for c in ACTIVITY)},
             {", ".join(f"CAST(s.{c} AS DOUBLE) AS {c}" for c in SHOW_FEATURES)}
      FROM f JOIN members m USING (user_id) JOIN shows s USING (show_id) LEFT JOIN g USING (show_id) WHERE f.rating BETWEEN 1 AND 10),
n AS (SELECT * REPLACE ({", ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in raw)}) FROM j),
r AS (SELECT *, {", ".join(f"{e} AS {c}" for c, e in TRAINING_RATIOS.items())} FROM n)
SELECT user_id, show_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index, dense_rank() OVER (ORDER BY show_id) - 1 AS show_index, rating,
       {", ".join(f"{z(c)} AS {c}" for c in TRAINING_MEASURES)}, [{", ".join(z(f"counts[{k}]") for k in range(1, 16))}] AS genre_counts
FROM r
"""


RATING_TRAINING_TABLE_SQL = _training_sql()


# ---------------------------------------------------------------------------------------------
# Rating model: a linear term on side features plus a matrix-factorisation term on residuals.


@dataclass
class RatingModel:
    intercept: float
    user_coefs: dict
    show_coefs: dict
    user_means: dict
    factors: ALSModel
    users: DataFrame
    shows: DataFrame


def _side_tables(spark: SparkSession, root: str):
    members = impute_mean(_members(spark, root), ACTIVITY).select("user_id", *ACTIVITY)
    shows = _shows(spark, root).select("show_id", *[F.col(c).cast("double").alias(c) for c in SHOW_FEATURES])
    return members, shows


def rating_rows(spark: SparkSession, root: str) -> DataFrame:
    """Filtered score rows with a real rating (1-10), joined to side features, each with a
    seeded train/test flag from a stable hash of the row."""
    rows = filtered_scores(spark, root).where(is_rating())
    members, shows = _side_tables(spark, root)
    out = enrich_join(rows, [(members, "user_id"), (shows, "show_id")])
    h = stable_hash(SEED, "user_id", "show_id", "rating", "rated_at") % 100
    return out.withColumn("is_test", h < 20).withColumn("rating", F.col("rating").cast("double"))


def fit_rating_model(spark: SparkSession, train: DataFrame, rank: int = 8) -> RatingModel:
    """Least squares of the rating on member and show side features, then ALS on the residuals
    with dense member and show indexes."""
    feats = [*ACTIVITY, *SHOW_FEATURES]
    m = moments(train, [*feats, "rating"])
    b0, beta, _ = ols(m, ridge=1e-6)
    coefs = dict(zip(feats, beta))
    lin = F.lit(b0)
    for c in feats:
        lin = lin + F.lit(float(coefs[c])) * F.col(c)
    users = label_encode(train, "user_id", name="uidx").select("user_id", F.col("uidx").cast("int").alias("uidx"))
    shows = label_encode(train, "show_id", name="sidx").select("show_id", F.col("sidx").cast("int").alias("sidx"))
    resid = (train.withColumn("resid", F.col("rating") - lin)
             .join(users, on="user_id").join(shows, on="show_id"))
    ensure_rdd_checkpoint_dir(spark)
    als = ALS(rank=rank, maxIter=10, regParam=0.1, userCol="uidx", itemCol="sidx", ratingCol="resid",
              coldStartStrategy="nan", seed=SEED, nonnegative=False)
    model = als.fit(resid)
    return RatingModel(b0, {c: coefs[c] for c in ACTIVITY}, {c: coefs[c] for c in SHOW_FEATURES},
                       {}, model, users, shows)


def predict(model: RatingModel, rows: DataFrame) -> DataFrame:
    lin = F.lit(model.intercept)
    for c, b in {**model.user_coefs, **model.show_coefs}.items():
        lin = lin + F.lit(float(b)) * F.col(c)
    scored = (rows.join(model.users, on="user_id", how="left").join(model.shows, on="show_id", how="left"))
    withf = model.factors.transform(scored.withColumn("uidx", F.coalesce("uidx", F.lit(-1)))
                                    .withColumn("sidx", F.coalesce("sidx", F.lit(-1))))
    resid = F.when(F.isnan("prediction") | F.col("prediction").isNull(), F.lit(0.0)).otherwise(F.col("prediction"))
    return withf.withColumn("predicted", clamp(lin + resid, 0.0, 10.0))


def save_rating_model(model: RatingModel, path: str) -> None:
    """Persist the factor model, the linear coefficients and the id encoders."""
    spark = model.users.sparkSession
    model.factors.write().overwrite().save(f"{path}/factors")
    coefs = [("intercept", float(model.intercept))] + [(k, float(v)) for k, v in
                                                      {**model.user_coefs, **model.show_coefs}.items()]
    spark.createDataFrame(coefs, "term string, coefficient double").write.mode("overwrite").parquet(f"{path}/linear")
    model.users.write.mode("overwrite").parquet(f"{path}/users")
    model.shows.write.mode("overwrite").parquet(f"{path}/shows")


def load_rating_model(spark: SparkSession, path: str) -> RatingModel:
    coefs = {r["term"]: r["coefficient"] for r in spark.read.parquet(f"{path}/linear").collect()}
    return RatingModel(coefs.pop("intercept"), {c: coefs[c] for c in ACTIVITY}, {c: coefs[c] for c in SHOW_FEATURES},
                       {}, ALSModel.load(f"{path}/factors"), spark.read.parquet(f"{path}/users"),
                       spark.read.parquet(f"{path}/shows"))


def _trained(spark: SparkSession, root: str):
    rows = rating_rows(spark, root).cache()
    train = rows.where(~F.col("is_test"))
    if train.isEmpty():
        return rows, None
    model = fit_rating_model(spark, train)
    path = scratch_path(spark, "models")
    save_rating_model(model, path)
    return rows, load_rating_model(spark, path)


def show_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on 80% of the rated rows, report test RMSE and MAE against the training mean."""
    rows, model = _trained(spark, root)
    train = rows.where(~F.col("is_test"))
    test = rows.where(F.col("is_test"))
    if model is None:
        return spark.createDataFrame([(0, test.count(), None, None, None)], "train_rows bigint, test_rows bigint, "
                                     "rmse double, mae double, baseline_rmse double")
    mean = train.agg(F.avg("rating")).first()[0]
    scored = predict(model, test)
    err = F.col("predicted") - F.col("rating")
    base = F.lit(mean) - F.col("rating")
    m = scored.agg(F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(err * err)).alias("rmse"),
                   F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(base * base)).alias("baseline_rmse"))
    return m.select(F.lit(train.count()).cast("bigint").alias("train_rows"), "test_rows", "rmse", "mae",
                    "baseline_rmse")


def show_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ``n`` predicted shows for every member of the filtered set, with show details.

    A prediction is ``intercept + member term + show term + factor dot product``, clamped to
    [0, 10]; member and show parts are folded into per-side biases and the factor vectors are
    scored in blocks, keeping only the best ``n`` per member in each block."""
    rows, model = _trained(spark, root)
    if model is None:
        return spark.createDataFrame([], "user_id bigint, rank int, show_id bigint, name string, genres string, "
                                         "predicted double")
    base = filtered_scores(spark, root)
    members, shows = _side_tables(spark, root)
    cand_users = base.select("user_id").distinct().join(members, on="user_id")
    cand_shows = base.select("show_id").distinct().join(shows, on="show_id")
    ub = F.lit(model.intercept)
    for c, b in model.user_coefs.items():
        ub = ub + F.lit(float(b)) * F.col(c)
    sb = F.lit(0.0)
    for c, b in model.show_coefs.items():
        sb = sb + F.lit(float(b)) * F.col(c)
    rank = model.factors.rank
    zero = F.array(*[F.lit(0.0)] * rank)
    uf = model.factors.userFactors.select(F.col("id").alias("uidx"), F.col("features").alias("_uf"))
    sf = model.factors.itemFactors.select(F.col("id").alias("sidx"), F.col("features").alias("_sf"))
    left = (cand_users.withColumn("_ub", ub).join(model.users, on="user_id", how="left")
            .join(uf, on="uidx", how="left").withColumn("_uf", F.coalesce(F.col("_uf").cast("array<double>"), zero)))
    right = (cand_shows.withColumn("_sb", sb).join(model.shows, on="show_id", how="left")
             .join(sf, on="sidx", how="left").withColumn("_sf", F.coalesce(F.col("_sf").cast("array<double>"), zero)))
    top = blocked_top_k(left, right, "user_id", "show_id", "_uf", "_sf", n, metric="dot", left_bias="_ub",
                        right_bias="_sb", clamp=(0.0, 10.0))
    details = _shows(spark, root).select("show_id", "name", "genres")
    rows.unpersist()
    return (top.select(F.col("_lid").alias("user_id"), F.col("rank").cast("int"), F.col("_rid").alias("show_id"),
                       F.col("_score").alias("predicted"))
            .join(details, on="show_id").select("user_id", "rank", "show_id", "name", "genres", "predicted"))
