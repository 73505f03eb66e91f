"""Daily share prices: parsing, scaling, lag windows, time splits and a one-step forecast.

Input table ``price_bars``: one row per ticker and trading day, date text ``M/d/yyyy`` and
close and volume as text with thousands separators. Rows equal in (ticker, date) are copies.

Every series is one ticker over a fixed span of trading days, so per-ticker windows and the
per-ticker model fit (``applyInPandas``) work on groups whose size does not grow with the
number of tickers; more tickers mean more groups spread over more tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_date
from quarry.functions.units import coerce_numeric
from quarry.operators.ordering import ordered_split, sliding_sequences
from quarry.session import read_table

DATE_FORMAT = "M/d/yyyy"
WINDOW = 120
TRAIN_FRACTION = 0.8


def parsed_closes(spark: SparkSession, root: str) -> DataFrame:
    """``(ticker, trade_date, close)``: one row per ticker and day, close parsed (null when it
    does not parse)."""
    bars = read_table(spark, root, "price_bars").dropDuplicates(["ticker", "date"])
    return bars.select("ticker", parse_date("date", DATE_FORMAT).alias("trade_date"),
                       coerce_numeric("close").alias("close"))


def _valid_closes(spark: SparkSession, root: str) -> DataFrame:
    return parsed_closes(spark, root).where(F.col("close").isNotNull() & F.col("trade_date").isNotNull())


def price_minmax(spark: SparkSession, root: str) -> DataFrame:
    """Closes scaled to [0, 1] by each ticker's minimum and maximum; the inverse is
    ``min + scaled * (max - min)``."""
    closes = parsed_closes(spark, root)
    bounds = closes.groupBy("ticker").agg(F.min("close").alias("_lo"), F.max("close").alias("_hi"))
    scaled = F.when(F.col("_hi") > F.col("_lo"), (F.col("close") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return closes.join(bounds, on="ticker").select("ticker", "trade_date", "close", scaled.alias("scaled"))


_CLOSE_SQL = ("SELECT DISTINCT ON (ticker, date) ticker, CAST(strptime(date, '%-m/%-d/%Y') AS DATE) AS trade_date, "
              "TRY_CAST(replace(close, ',', '') AS DOUBLE) AS close FROM price_bars")

PRICE_MINMAX_SQL = f"""
WITH c AS ({_CLOSE_SQL}),
b AS (SELECT ticker, min(close) AS lo, max(close) AS hi FROM c GROUP BY ticker)
SELECT ticker, trade_date, close, CASE WHEN hi > lo THEN (close - lo) / (hi - lo) END AS scaled FROM c JOIN b USING (ticker)
"""


def price_lag_windows(spark: SparkSession, root: str, length: int = WINDOW) -> DataFrame:
    """For each ticker and day after the first ``length``, the previous ``length`` closes
    (oldest first) and the day's close as target."""
    seq = sliding_sequences(_valid_closes(spark, root), ["ticker"], "trade_date", "close", length)
    return seq.select("ticker", "trade_date", F.col("history").cast("array<double>").alias("history"),
                      F.col("close").alias("target"))


PRICE_LAG_WINDOWS_SQL = f"""
WITH c AS ({_CLOSE_SQL}), v AS (SELECT * FROM c WHERE close IS NOT NULL AND trade_date IS NOT NULL),
w AS (SELECT ticker, trade_date, close,
             list(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING) AS history,
             row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS pos FROM v)
SELECT ticker, trade_date, history, close AS target FROM w WHERE pos > 120
"""


def price_time_split(spark: SparkSession, root: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """The first floor(fraction * n) days of each ticker train, the rest test."""
    return ordered_split(_valid_closes(spark, root), ["ticker"], "trade_date", fraction, "is_train") \
        .select("ticker", "trade_date", "is_train")


PRICE_TIME_SPLIT_SQL = f"""
WITH c AS ({_CLOSE_SQL}), v AS (SELECT * FROM c WHERE close IS NOT NULL AND trade_date IS NOT NULL)
SELECT ticker, trade_date,
       row_number() OVER (PARTITION BY ticker ORDER BY trade_date) <= floor(0.8 * count(*) OVER (PARTITION BY ticker)) AS is_train
FROM v
"""


def _forecast_series(length: int, fraction: float):
    """Per-ticker fit: scale by the training span, window, least squares, score."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        y = pdf["close"].to_numpy(dtype=float)
        n = len(y)
        w = n - length
        if w < 2:
            return pd.DataFrame(columns=["ticker", "trade_date", "is_train", "target", "forecast",
                                         "previous", "lo", "hi"])
        n_train = int(np.floor(fraction * w))
        last_train_day = length + n_train - 1
        lo, hi = y[: last_train_day + 1].min(), y[: last_train_day + 1].max()
        span = hi - lo if hi > lo else 1.0
        s = (y - lo) / span
        idx = np.arange(length)[None, :] + np.arange(w)[:, None]
        x = np.hstack([np.ones((w, 1)), s[idx]])
        t = s[length:]
        coef = np.zeros(length + 1)
        if n_train > 0:
            coef, *_ = np.linalg.lstsq(x[:n_train], t[:n_train], rcond=None)
        pred = x @ coef
        return pd.DataFrame({
            "ticker": pdf["ticker"].iloc[0],
            "trade_date": pdf["trade_date"].to_numpy()[length:],
            "is_train": np.arange(w) < n_train,
            "target": t, "forecast": pred, "previous": s[length - 1: n - 1],
            "lo": lo, "hi": lo + span,
        })
    return fit


FORECAST_SCHEMA = ("ticker string, trade_date date, is_train boolean, target double, forecast double, "
                   "previous double, lo double, hi double")


def forecast_rows(spark: SparkSession, root: str, length: int = WINDOW, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Scaled target, forecast and previous close for every window of every ticker, with the
    scaling bounds. Each ticker is one ``applyInPandas`` group (its whole series)."""
    closes = _valid_closes(spark, root)
    return closes.groupBy("ticker").applyInPandas(_forecast_series(length, fraction), FORECAST_SCHEMA)


def price_forecast_prices(spark: SparkSession, root: str) -> DataFrame:
    """Test-day forecasts unscaled back to price units, beside the actual close."""
    rows = forecast_rows(spark, root).where(~F.col("is_train"))
    span = F.col("hi") - F.col("lo")
    return rows.select("ticker", "trade_date", (F.col("lo") + F.col("target") * span).alias("close"),
                       (F.col("lo") + F.col("forecast") * span).alias("forecast"))


def price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: windows, train and test RMSE of the autoregressive forecast in scaled
    units, and the test RMSE of repeating the previous close."""
    rows = forecast_rows(spark, root)
    sq = (F.col("forecast") - F.col("target")) ** 2
    naive = (F.col("previous") - F.col("target")) ** 2
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sqrt(F.avg(F.when(F.col("is_train"), sq))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(~F.col("is_train"), sq))).alias("test_rmse"),
        F.sqrt(F.avg(F.when(~F.col("is_train"), naive))).alias("naive_rmse"))
