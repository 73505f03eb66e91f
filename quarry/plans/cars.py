"""Used-car listings: unit parsing, outliers, imputation, profiling and price models.

Input table ``car_listings``: one row per listing with text quantities ("18.2 kmpl",
"1197 CC", "82 bhp"), categorical columns and the price in lakh (null when unsold).
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.units import leading_number, parse_quantity, token_at
from quarry.operators.cleaning import impute_group_mean, impute_regression, mask_outliers, outlier_report
from quarry.operators.distributions import histogram
from quarry.operators.features import one_hot_long, polynomial_terms, random_split, stable_hash
from quarry.operators.profile import null_counts, value_counts
from quarry.operators.regression import (gradient_descent_history, lasso, linear_prediction, moments, ols,
                                         standardized_gram)
from quarry.operators.relational import derive_features, drop_missing, patch_values, recode, select_columns
from quarry.operators.stats import correlation_pairs
from quarry.session import read_table, scratch_path
from quarry.sources.files import read_delimited, write_delimited

CURRENT_YEAR = 2024
# CNG and LPG mileage is given per kilogram; 1.4 converts it to km per litre.
MILEAGE_FACTORS = {"km/kg": 1.4}
NUMERIC = ["car_age", "kilometers_driven", "mileage_kmpl", "engine_cc", "power_bhp", "seats", "price"]
PRICE_FEATURES = ["car_age", "engine_cc", "power_bhp"]
SPLIT_SEED = 42
# Electric cars have no fuel mileage of their own; this is their equivalent in km per litre.
ELECTRIC_KMPL = 67.2
OWNER_RANKS = {"First": 1, "Second": 2, "Third": 3, "Fourth & Above": 4}


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_listings")


def parse_listings(raw: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Numeric features from raw listings: brand and model, car age, mileage in kmpl, engine
    size and power; ``new_price`` is dropped."""
    return raw.select(
        "listing_id", "name",
        token_at("name", 0).alias("brand"), token_at("name", 1).alias("model"),
        "location", (F.lit(current_year) - F.col("year")).cast("bigint").alias("car_age"),
        "kilometers_driven", "fuel_type", "transmission", "owner_type",
        parse_quantity("mileage", MILEAGE_FACTORS).alias("mileage_kmpl"),
        leading_number("engine").alias("engine_cc"), leading_number("power").alias("power_bhp"),
        "seats", "price")


def car_unit_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Parsed numeric features of every listing."""
    return parse_listings(_listings(spark, root))


_NUM = "TRY_CAST(CASE WHEN {c} IS NULL OR {c} IN ('', 'null', 'N/A') THEN NULL ELSE split_part({c}, ' ', 1) END AS DOUBLE)"
CAR_UNIT_PARSING_SQL = f"""
SELECT listing_id, name, string_split(name, ' ')[1] AS brand, string_split(name, ' ')[2] AS model, location,
       CAST(2024 - year AS BIGINT) AS car_age, kilometers_driven, fuel_type, transmission, owner_type,
       CASE WHEN regexp_extract(mileage, '^[^ ]* (.*)$', 1) = 'km/kg' THEN {_NUM.format(c='mileage')} * 1.4
            ELSE {_NUM.format(c='mileage')} END AS mileage_kmpl,
       {_NUM.format(c='engine')} AS engine_cc, {_NUM.format(c='power')} AS power_bhp, seats, price
FROM car_listings
"""


def car_sale_features(spark: SparkSession, root: str) -> DataFrame:
    """Numbers only, for price models: one row per sold car, its categories as codes.

    Categories outside the known ones have a null code.
    """
    sold = drop_missing(parse_listings(_listings(spark, root)), ["price"])
    known = patch_values(sold, "mileage_kmpl", [(F.col("fuel_type") == "Electric", ELECTRIC_KMPL)])
    coded = recode(known, "transmission", {"Automatic": 1, "Manual": 0}, unmatched="null", out="automatic")
    coded = recode(coded, "owner_type", OWNER_RANKS, unmatched="null", out="owner_rank")
    coded = derive_features(coded, {"diesel": F.col("fuel_type").eqNullSafe("Diesel").cast("int")})
    return select_columns(coded, ["listing_id", "car_age", "kilometers_driven", "mileage_kmpl", "engine_cc", "power_bhp",
                                  "seats", "automatic", "owner_rank", "diesel", "price"])


CAR_SALE_FEATURES_SQL = f"""
SELECT listing_id, car_age, kilometers_driven, CASE WHEN fuel_type = 'Electric' THEN 67.2 ELSE mileage_kmpl END AS mileage_kmpl,
       engine_cc, power_bhp, seats, CASE transmission WHEN 'Automatic' THEN 1 WHEN 'Manual' THEN 0 END AS automatic,
       CASE owner_type WHEN 'First' THEN 1 WHEN 'Second' THEN 2 WHEN 'Third' THEN 3 WHEN 'Fourth & Above' THEN 4 END AS owner_rank,
       CASE WHEN fuel_type = 'Diesel' THEN 1 ELSE 0 END AS diesel, price
FROM ({CAR_UNIT_PARSING_SQL}) WHERE price IS NOT NULL AND NOT isnan(price)
"""


def _masked_sql() -> str:
    cols = ["car_age", "kilometers_driven", "mileage_kmpl", "engine_cc", "power_bhp", "seats", "price"]
    fences = ", ".join(f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in cols)
    masked = ", ".join(
        f"CASE WHEN CAST({c} AS DOUBLE) < q1_{c} - 1.5 * (q3_{c} - q1_{c}) OR CAST({c} AS DOUBLE) > "
        f"q3_{c} + 1.5 * (q3_{c} - q1_{c}) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}" for c in cols)
    return (f"WITH p AS ({CAR_UNIT_PARSING_SQL}), f AS (SELECT {fences} FROM p) "
            f"SELECT listing_id, brand, model, {masked} FROM p, f")


CAR_OUTLIER_MASK_SQL = _masked_sql()

CAR_CORRELATIONS_SQL = "WITH m AS (" + CAR_OUTLIER_MASK_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n, CASE WHEN regr_count({a}, {b}) >= 2 "
    f"AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN regr_sxy({a}, {b}) / "
    f"sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r FROM m"
    for i, a in enumerate(["car_age", "kilometers_driven", "mileage_kmpl", "engine_cc", "power_bhp", "seats", "price"])
    for b in ["car_age", "kilometers_driven", "mileage_kmpl", "engine_cc", "power_bhp", "seats", "price"][i + 1:])


CAR_GROUP_MEAN_IMPUTE_SQL = "WITH m AS (" + CAR_OUTLIER_MASK_SQL + """),
g AS (SELECT brand, model, avg(engine_cc) AS ge, avg(power_bhp) AS gp, avg(seats) AS gs FROM m
      WHERE brand IS NOT NULL AND model IS NOT NULL GROUP BY brand, model),
f AS (SELECT m.listing_id, coalesce(m.engine_cc, g.ge) AS engine_cc, coalesce(m.power_bhp, g.gp) AS power_bhp,
             coalesce(m.seats, g.gs) AS seats, m.engine_cc IS NULL AS engine_filled,
             m.power_bhp IS NULL AS power_filled, m.seats IS NULL AS seats_filled
      FROM m LEFT JOIN g ON m.brand = g.brand AND m.model = g.model),
o AS (SELECT avg(engine_cc) AS oe, avg(power_bhp) AS op, avg(seats) AS os FROM f)
SELECT listing_id, coalesce(engine_cc, oe) AS engine_cc, coalesce(power_bhp, op) AS power_bhp,
       coalesce(seats, os) AS seats, engine_filled, power_filled, seats_filled FROM f, o
"""


def masked_listings(spark: SparkSession, root: str) -> DataFrame:
    parsed = parse_listings(_listings(spark, root))
    base = parsed.select("listing_id", "brand", "model", *[F.col(c).cast("double").alias(c) for c in NUMERIC])
    return mask_outliers(base, NUMERIC)


def car_outlier_mask(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features with values outside the 1.5 IQR fences set to null."""
    return masked_listings(spark, root)


def non_null_counts(df: DataFrame, cols) -> DataFrame:
    """Non-null count per column, one aggregate: (column_name, n_present)."""
    return null_counts(df.select(*cols)).select("column_name", "n_present")


def car_outlier_mask_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-null counts of each numeric feature before and after masking."""
    parsed = parse_listings(_listings(spark, root)).select(*[F.col(c).cast("double").alias(c) for c in NUMERIC])
    before = non_null_counts(parsed, NUMERIC).withColumnRenamed("n_present", "before")
    after = non_null_counts(masked_listings(spark, root), NUMERIC).withColumnRenamed("n_present", "after")
    return before.join(after, on="column_name")


def car_outlier_report(spark: SparkSession, root: str) -> DataFrame:
    """Normality-chosen outlier bounds, outlier counts and scale labels per numeric feature."""
    parsed = parse_listings(_listings(spark, root))
    return outlier_report(parsed.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC]), NUMERIC)


def group_filled(spark: SparkSession, root: str) -> DataFrame:
    masked = masked_listings(spark, root)
    return impute_group_mean(masked, ["brand", "model"], ["engine_cc", "power_bhp", "seats"])


def car_group_mean_impute(spark: SparkSession, root: str) -> DataFrame:
    """Engine, power and seats filled by brand-and-model means, then overall means."""
    out = group_filled(spark, root)
    return out.select("listing_id", "engine_cc", "power_bhp", "seats",
                      F.col("engine_cc_filled").alias("engine_filled"),
                      F.col("power_bhp_filled").alias("power_filled"),
                      F.col("seats_filled").alias("seats_filled"))


def car_group_mean_histogram(spark: SparkSession, root: str, column: str = "engine_cc") -> DataFrame:
    """Histogram of original against filled values of one imputed column (20 bins)."""
    out = group_filled(spark, root).withColumn(
        "origin", F.when(F.col(f"{column}_filled"), "filled").otherwise("original"))
    return histogram(out, column, 20, by="origin")


def regression_filled(spark: SparkSession, root: str) -> DataFrame:
    filled = group_filled(spark, root)
    with_price = impute_regression(filled, "price", PRICE_FEATURES)
    return impute_regression(with_price, "mileage_kmpl", PRICE_FEATURES)


def car_regression_impute(spark: SparkSession, root: str) -> DataFrame:
    """Price, then mileage, filled by least squares on car age, engine size and power."""
    return regression_filled(spark, root).select("listing_id", "price", "mileage_kmpl")


def car_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r for the 21 pairs of numeric features after outlier masking."""
    return correlation_pairs(masked_listings(spark, root), NUMERIC)


def car_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing and present values per column of the raw listings."""
    return null_counts(_listings(spark, root))


CAR_NULL_COUNTS_SQL = """
SELECT column_name, n_missing, n - n_missing AS n_present FROM (
  SELECT count(*) AS n,
         count(*) - count(listing_id) AS listing_id, count(*) - count(name) AS name,
         count(*) - count(location) AS location, count(*) - count(year) AS year,
         count(*) - count(kilometers_driven) AS kilometers_driven, count(*) - count(fuel_type) AS fuel_type,
         count(*) - count(transmission) AS transmission, count(*) - count(owner_type) AS owner_type,
         count(*) - count(mileage) AS mileage, count(*) - count(engine) AS engine, count(*) - count(power) AS power,
         count(*) FILTER (WHERE seats IS NULL OR isnan(seats)) AS seats, count(*) - count(new_price) AS new_price,
         count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price
  FROM car_listings
) UNPIVOT (n_missing FOR column_name IN (listing_id, name, location, year, kilometers_driven, fuel_type,
           transmission, owner_type, mileage, engine, power, seats, new_price, price))
"""


def car_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each value of fuel type, transmission and owner type."""
    return value_counts(_listings(spark, root), ["fuel_type", "transmission", "owner_type"])


CAR_CATEGORY_COUNTS_SQL = """
SELECT 'fuel_type' AS column_name, fuel_type AS value, count(*) AS n FROM car_listings WHERE fuel_type IS NOT NULL GROUP BY 2
UNION ALL SELECT 'transmission', transmission, count(*) FROM car_listings WHERE transmission IS NOT NULL GROUP BY 2
UNION ALL SELECT 'owner_type', owner_type, count(*) FROM car_listings WHERE owner_type IS NOT NULL GROUP BY 2
"""


def car_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Indicators for fuel type and transmission without the first sorted level of each."""
    return one_hot_long(_listings(spark, root), "listing_id", ["fuel_type", "transmission"])


CAR_ONE_HOT_SQL = """
WITH lv AS (
  SELECT 'fuel_type' AS col, v FROM (SELECT DISTINCT fuel_type AS v FROM car_listings WHERE fuel_type IS NOT NULL)
  WHERE v > (SELECT min(fuel_type) FROM car_listings)
  UNION ALL
  SELECT 'transmission', v FROM (SELECT DISTINCT transmission AS v FROM car_listings WHERE transmission IS NOT NULL)
  WHERE v > (SELECT min(transmission) FROM car_listings)
)
SELECT c.listing_id, lv.col || '=' || lv.v AS feature,
       CAST(coalesce(CASE lv.col WHEN 'fuel_type' THEN c.fuel_type = lv.v ELSE c.transmission = lv.v END, false) AS INTEGER) AS value
FROM car_listings c, lv
"""


def listing_csv_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write listings as headed, quoted CSV and read them back with inferred types, cast to
    the source types. Text columns are read as text, so digits-only text keeps its form."""
    src = _listings(spark, root)
    path = path or scratch_path(spark, "exports")
    write_delimited(src, path)
    back = read_delimited(spark, path, header=True, keep_text=[f.name for f in src.schema.fields
                                                                if f.dataType.simpleString() == "string"])
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in src.schema.fields])


def price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed listings with price, car age, engine size and power all present."""
    parsed = parse_listings(_listings(spark, root))
    return parsed.where(F.col("price").isNotNull() & F.col("car_age").isNotNull()
                        & F.col("engine_cc").isNotNull() & F.col("power_bhp").isNotNull()) \
        .select("listing_id", *[F.col(c).cast("double").alias(c) for c in PRICE_FEATURES],
                F.col("price").cast("double").alias("price"), "kilometers_driven")


def _terms_frame(spark: SparkSession, terms, coefs, r2=None) -> DataFrame:
    rows = [(t, float(c)) + ((float(r2),) if r2 is not None else ()) for t, c in zip(terms, coefs)]
    schema = "term string, coefficient double" + (", r2 double" if r2 is not None else "")
    return spark.createDataFrame(rows, schema)


def car_price_ols(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of price on car age, engine size and power, with R-squared."""
    b0, beta, r2 = ols(moments(price_rows(spark, root), [*PRICE_FEATURES, "price"]))
    return _terms_frame(spark, ["intercept", *PRICE_FEATURES], [b0, *beta], r2)


def car_price_ols_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Fitted price per listing from the least-squares line."""
    rows = price_rows(spark, root)
    b0, beta, _ = ols(moments(rows, [*PRICE_FEATURES, "price"]))
    return rows.select("listing_id", "price", linear_prediction(b0, beta, PRICE_FEATURES).alias("fitted"))


def car_price_polynomial(spark: SparkSession, root: str) -> DataFrame:
    """Degree-2 polynomial least squares of price on car age and power."""
    parsed = parse_listings(_listings(spark, root)).where(
        F.col("price").isNotNull() & F.col("car_age").isNotNull() & F.col("power_bhp").isNotNull())
    terms = polynomial_terms(["car_age", "power_bhp"], 2)
    names = [t for t, _ in terms[1:]]
    m = moments(parsed, [e for _, e in terms[1:]] + [F.col("price")], names + ["price"])
    b0, beta, r2 = ols(m)
    return _terms_frame(spark, ["1", *names], [b0, *beta], r2)


def car_price_ridge(spark: SparkSession, root: str, alpha: float = 10.0) -> DataFrame:
    """Ridge regression of price, penalty ``alpha`` on the squared slopes."""
    b0, beta, _ = ols(moments(price_rows(spark, root), [*PRICE_FEATURES, "price"]), ridge=alpha)
    return _terms_frame(spark, ["intercept", *PRICE_FEATURES], [b0, *beta])


def car_price_lasso(spark: SparkSession, root: str, alpha: float = 0.3) -> DataFrame:
    """Lasso regression of price: RSS / (2n) + alpha * sum |slope|."""
    b0, beta = lasso(moments(price_rows(spark, root), [*PRICE_FEATURES, "price"]), alpha)
    return _terms_frame(spark, ["intercept", *PRICE_FEATURES], [b0, *[0.0 if b == 0 else b for b in beta]])


def _split(df: DataFrame, key: str, seed: int = SPLIT_SEED, test: float = 0.2) -> tuple[DataFrame, DataFrame]:
    flagged = random_split(df, key, test, seed)
    return flagged.where(~F.col("is_test")).drop("is_test"), flagged.where(F.col("is_test")).drop("is_test")


def car_price_glm(spark: SparkSession, root: str, reg: float = 1e-4) -> DataFrame:
    """Gaussian GLM with a light L2 penalty, scored on held-out rows against plain OLS."""
    rows = price_rows(spark, root).cache()
    train, test = _split(rows, "listing_id")
    asm = VectorAssembler(inputCols=PRICE_FEATURES, outputCol="features")
    model = GeneralizedLinearRegression(family="gaussian", link="identity", regParam=reg, labelCol="price",
                                        featuresCol="features", maxIter=100).fit(asm.transform(train))
    scored = model.transform(asm.transform(test))
    b0, beta, _ = ols(moments(train, [*PRICE_FEATURES, "price"]))
    scored = scored.withColumn("_ols", linear_prediction(b0, beta, PRICE_FEATURES))
    err, oerr = F.col("prediction") - F.col("price"), F.col("_ols") - F.col("price")
    m = scored.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(err * err).alias("_mse"),
                   F.avg(oerr * oerr).alias("_omse"), F.var_pop("price").alias("_v"))
    return m.select(F.lit(train.count()).cast("bigint").alias("train_rows"), "test_rows",
                    F.sqrt("_mse").alias("rmse"), (1 - F.col("_mse") / F.col("_v")).alias("r2"),
                    (1 - F.col("_omse") / F.col("_v")).alias("ols_r2"))


def car_price_descent(spark: SparkSession, root: str, lr: float = 0.1, epochs: int = 10) -> DataFrame:
    """Full-batch gradient descent on standardised features; RMSE before each update."""
    m = moments(price_rows(spark, root), [*PRICE_FEATURES, "price"])
    xtx, xty, yty, _ = standardized_gram(m)
    history, _ = gradient_descent_history(xtx, xty, yty, m.n, lr, epochs)
    return spark.createDataFrame([(i + 1, h) for i, h in enumerate(history)], "epoch int, rmse double")


def car_price_descent_weights(spark: SparkSession, root: str, lr: float = 0.1, epochs: int = 10) -> DataFrame:
    """Final descent weights on the standardised scale and their R-squared."""
    m = moments(price_rows(spark, root), [*PRICE_FEATURES, "price"])
    xtx, xty, yty, _ = standardized_gram(m)
    _, w = gradient_descent_history(xtx, xty, yty, m.n, lr, epochs)
    sse = w @ xtx @ w - 2 * w @ xty + yty
    r2 = 1 - sse / (m.n * m.cov[-1, -1])
    return _terms_frame(spark, ["intercept", *PRICE_FEATURES], list(w), r2)


def car_price_minibatch(spark: SparkSession, root: str, lr: float = 0.05, fraction: float = 0.1,
                        steps: int = 20, seed: int = SPLIT_SEED) -> DataFrame:
    """Gradient steps on seeded samples of rows (about ``fraction`` per step), capped at
    ``steps``. Each step draws its rows by a hash of (listing, step) and aggregates the
    gradient on the cluster; the sample's RMSE is logged before the update."""
    rows = price_rows(spark, root)
    m = moments(rows, [*PRICE_FEATURES, "price"])
    d = len(PRICE_FEATURES)
    sd = [float((m.cov[i, i] * m.n / (m.n - 1)) ** 0.5) for i in range(d)]
    z = rows.select("listing_id", "price",
                    *[((F.col(c) - F.lit(float(m.mean[i]))) / F.lit(sd[i])).alias(f"z{i}")
                      for i, c in enumerate(PRICE_FEATURES)]).cache()
    w = [0.0] * (d + 1)
    log = []
    for step in range(1, steps + 1):
        pick = (stable_hash(seed + step, "listing_id") % 1_000_000) < int(fraction * 1_000_000)
        pred = F.lit(w[0])
        for i in range(d):
            pred = pred + F.lit(w[i + 1]) * F.col(f"z{i}")
        err = pred - F.col("price")
        g = z.where(pick).agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                              F.avg(err).alias("g0"), *[F.avg(err * F.col(f"z{i}")).alias(f"g{i + 1}")
                                                        for i in range(d)]).first()
        if not g["n"]:
            log.append((step, 0, None))
            continue
        log.append((step, int(g["n"]), float(g["mse"]) ** 0.5))
        w = [w[j] - lr * 2.0 * g[f"g{j}"] for j in range(d + 1)]
    z.unpersist()
    return spark.createDataFrame(log, "step int, rows bigint, rmse double")


def car_price_tree(spark: SparkSession, root: str, depth: int = 5) -> DataFrame:
    """Regression tree of price (depth 5) scored by test MSE against the training mean."""
    parsed = parse_listings(_listings(spark, root))
    feats = ["car_age", "kilometers_driven", "engine_cc", "power_bhp"]
    rows = parsed.where(F.col("price").isNotNull()).na.drop(subset=feats) \
        .select("listing_id", *[F.col(c).cast("double").alias(c) for c in feats], F.col("price").cast("double"))
    train, test = _split(rows.cache(), "listing_id")
    asm = VectorAssembler(inputCols=feats, outputCol="features")
    model = DecisionTreeRegressor(maxDepth=depth, labelCol="price", seed=SPLIT_SEED).fit(asm.transform(train))
    mean_price = train.agg(F.avg("price")).first()[0]
    scored = model.transform(asm.transform(test))
    err = F.col("prediction") - F.col("price")
    base = F.lit(mean_price) - F.col("price")
    m = scored.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(err * err).alias("mse"),
                   F.avg(base * base).alias("baseline_mse"))
    return m.select(F.lit(train.count()).cast("bigint").alias("train_rows"), "test_rows", "mse", "baseline_mse")


def used_car_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Whole cleaning job: parse units, mask outliers, impute engine, power and seats by
    brand-and-model means, then price and mileage by regression. One row per listing."""
    filled = regression_filled(spark, root)
    return filled.select("listing_id", "brand", "model", *NUMERIC)


def used_car_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per numeric feature before and after the cleaning job."""
    parsed = parse_listings(_listings(spark, root)).select(*[F.col(c).cast("double").alias(c) for c in NUMERIC])
    before = null_counts(parsed).select("column_name", F.col("n_missing").alias("missing_before"))
    after = null_counts(used_car_cleanup(spark, root).select(*NUMERIC)) \
        .select("column_name", F.col("n_missing").alias("missing_after"))
    return before.join(after, on="column_name")
