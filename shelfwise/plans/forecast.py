"""Forecast evaluation and monitoring: drift, error reports, backtests,
model selection, write-once histories and a per-series forecaster.

Error metrics are sums and means of per-row terms, so every grouping is an
ordinary aggregate. The per-series forecaster runs one pandas function per
product (``applyInPandas``); a series holds one row per day of the extract
period at most, whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.functions import abs_pct_error, resum, sym_pct_error
from shelfwise.operators import append_once, latest_by, top_n
from shelfwise.plans.params import as_text
from shelfwise.session import scratch_dir, stored


def _week(c="business_date") -> F.Column:
    return F.date_trunc("week", F.col(c)).cast("date")


def _level(ratio: F.Column, base: F.Column, value: F.Column) -> F.Column:
    return (F.when(value.isNull() | base.isNull() | (base == 0), "UNKNOWN")
            .when(ratio > 1.5, "HIGH").when(ratio > 1.3, "MEDIUM").otherwise("OK"))


def weekly_drift(lake, days: int = 56) -> DataFrame:
    """Weekly WAPE of the baseline over the last ``days`` days against the
    mean of the previous four weeks, with a drift level."""
    f = lake.seasonal_baseline_forecast.filter(
        F.col("predicted").isNotNull() & (F.col("business_date") >= F.date_sub(lake.as_of_col, days - 1))
        & (F.col("business_date") <= lake.as_of_col))
    w = f.groupBy(_week().alias("week_start")).agg(
        F.sum(F.abs(F.col("actual") - F.col("predicted"))).alias("_err"), F.sum("actual").alias("_act"))
    w = w.select("week_start", F.when(F.col("_act") != 0, F.col("_err") / F.col("_act")).alias("wape"))
    # At most nine weeks: the ordered window is tiny.
    prev = F.avg("wape").over(Window.orderBy("week_start").rowsBetween(-4, -1))
    w = w.withColumn("prev4_mean", prev)
    ratio = F.try_divide(F.col("wape"), F.col("prev4_mean"))
    return w.select("week_start", "wape", "prev4_mean", ratio.alias("ratio"),
                    _level(ratio, F.col("prev4_mean"), F.col("wape")).alias("level"))


DRIFT_SCHEMA = "week_start date, wape double, prev4_mean double, ratio double, level string"


def new_drift_alerts(history: DataFrame, weekly: DataFrame, as_of) -> DataFrame:
    """The weeks that the alert history does not have yet; without any data,
    an 'UNKNOWN' row for the week of as_of, so that the silence is on record."""
    has_data = weekly.select(F.lit(1)).limit(1).exists()
    silent = (weekly.sparkSession.range(1)
              .select(F.date_trunc("week", F.lit(as_of)).cast("date").alias("week_start"),
                      *[F.lit(None).cast("double").alias(c) for c in ("wape", "prev4_mean", "ratio")], F.lit("UNKNOWN").alias("level"))
              .filter(~has_data))
    return weekly.unionByName(silent).join(history.select("week_start"), "week_start", "left_anti")


def forecast_drift_monitor(lake, days: int = 56, out: str | None = None) -> DataFrame:
    """Drift of the baseline forecast by week; weeks that the alert history
    under ``out`` does not have yet are added to it and never change after."""
    from shelfwise.plans.snapshots import read_history
    weekly = stored(weekly_drift(lake, days), "drift")
    out = out or scratch_dir(lake.spark, "drift-alerts")
    new = new_drift_alerts(read_history(lake.spark, out, DRIFT_SCHEMA), weekly, lake.as_of)
    (new.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week_start").parquet(out))
    return weekly


def category_drift(lake, days: int = 30) -> DataFrame:
    """Weekly per-category deviation of actual from predicted demand."""
    c = lake.category_forecast.filter(F.col("predicted").isNotNull()
                                      & (F.col("business_date") >= F.date_sub(lake.as_of_col, days - 1))
                                      & (F.col("business_date") <= lake.as_of_col))
    g = c.groupBy("category_id", _week().alias("week_start")).agg(F.sum("actual").alias("real_qty"),
                                                                   F.sum("predicted").alias("pred_qty"))
    dev = F.when(F.col("pred_qty") != 0, F.round(F.abs(F.col("real_qty") - F.col("pred_qty")) / F.col("pred_qty") * 100, 2))
    g = g.withColumn("deviation_pct", dev)
    return g.withColumn("level", F.when(F.col("deviation_pct").isNull(), "UNKNOWN").when(F.col("deviation_pct") > 30, "HIGH")
                        .when(F.col("deviation_pct") > 15, "MEDIUM").otherwise("OK"))


def forecast_summary_30d(lake, days: int = 30) -> DataFrame:
    """Thirty-day actual against predicted per category, overall WAPE and
    forecast coverage."""
    c = lake.category_forecast.filter((F.col("business_date") >= F.date_sub(lake.as_of_col, days - 1))
                                      & (F.col("business_date") <= lake.as_of_col))
    has = F.col("predicted").isNotNull()
    tot = c.agg(F.sum(F.when(has, F.abs(F.col("actual") - F.col("predicted")))).alias("e"),
                F.sum(F.when(has, F.col("actual"))).alias("a"), F.count(F.when(has, 1)).alias("n"),
                F.count(F.lit(1)).alias("m"))
    wape = tot.select(F.when(F.col("a") != 0, F.round(F.col("e") / F.col("a") * 100, 2))).scalar()
    cov = tot.select(F.when(F.col("m") > 0, F.round(F.col("n") / F.col("m") * 100, 1))).scalar()
    g = c.groupBy("category_id").agg(F.sum("actual").alias("real_qty"), F.sum("predicted").alias("pred_qty"))
    dev = F.when(F.col("pred_qty") != 0, F.round((F.col("real_qty") - F.col("pred_qty")) / F.col("pred_qty") * 100, 1))
    return g.select("category_id", "real_qty", "pred_qty", dev.alias("deviation_pct"), wape.alias("overall_wape"),
                    cov.alias("coverage_pct"))


def drift_alert_summary(lake, threshold: float = 30.0) -> DataFrame:
    """Category drift rows with status active / warning / resolved."""
    d = lake.category_drift if hasattr(lake, "category_drift") else category_drift(lake)
    st = (F.when(F.col("deviation_pct") >= threshold, "active").when(F.col("deviation_pct") >= threshold * 0.5, "warning")
          .otherwise("resolved"))
    d = d.withColumn("status", st)
    counts = d.agg(F.count(F.when(F.col("status") == "active", 1)).alias("a"),
                   F.count(F.when(F.col("status") == "warning", 1)).alias("w"))
    return d.select("category_id", "week_start", "deviation_pct", "status",
                    counts.select("a").scalar().alias("active_count"), counts.select("w").scalar().alias("warning_count"))


def forecast_explain_inputs(lake) -> DataFrame:
    """Overall WAPE, coverage and the five largest categories of the
    thirty-day forecast summary."""
    s = forecast_summary_30d(lake)
    n = s.agg(F.count(F.lit(1))).scalar()
    top = top_n(s, 5, [F.col("real_qty").desc(), F.col("category_id")])
    return top.select("category_id", "real_qty", "pred_qty", "deviation_pct", "overall_wape", "coverage_pct",
                      n.alias("total_categories"))


def _errors(df: DataFrame, by: list) -> DataFrame:
    a, p = F.col("actual"), F.col("predicted")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg(abs_pct_error(a, p)), 2).alias("mape"),
        F.round(F.avg(sym_pct_error(a, p)), 2).alias("smape"),
        F.round(F.when(F.sum(a) != 0, F.sum(F.abs(a - p)) / F.sum(a) * 100), 2).alias("wape"))


def forecast_error_report(lake, by: str = "method", min_count: int = 5) -> DataFrame:
    """MAPE, sMAPE and WAPE of the baseline grouped by method, product,
    category or month; groups with fewer than ``min_count`` points dropped."""
    f = lake.seasonal_baseline_forecast.filter(F.col("predicted").isNotNull())
    if by == "category_id":
        f = f.join(lake.dim_product.select("product_id", "category_id"), "product_id", "left")
        key = F.col("category_id")
    elif by == "month":
        key = F.trunc("business_date", "month").cast("string")
    elif by in ("method", "product_id"):
        key = F.col(by)
    else:
        raise ValueError(f"unknown grouping {by!r}")
    e = _errors(f.withColumn("group_value", key.cast("string")), ["group_value"])
    return e.filter(F.col("n") >= min_count)


def demand_eligibility_profile(lake) -> DataFrame:
    """History length, sale days, zero share and mean positive demand per
    product, with eligibility for per-series models."""
    f = lake.demand_features
    g = f.groupBy("product_id").agg(
        (F.datediff(F.max("business_date"), F.min("business_date")) + 1).cast("int").alias("history_days"),
        F.count(F.when(F.col("demand") > 0, 1)).alias("sale_days"),
        F.round(F.avg(F.when(F.col("demand") > 0, F.col("demand"))), 4).alias("mean_positive"))
    zero_pct = F.round((F.col("history_days") - F.col("sale_days")) / F.col("history_days") * 100, 2)
    eligible = (F.col("history_days") >= 90) & (F.col("sale_days") >= 30)
    reason = F.when(eligible, None).when(F.col("history_days") < 90, "short_history").otherwise("few_sales")
    return g.select("product_id", "history_days", "sale_days", zero_pct.alias("zero_pct"), "mean_positive",
                    eligible.alias("eligible"), reason.alias("reason"))


def walk_forward_backtest(lake) -> DataFrame:
    """Monthly folds of baseline errors, pooled and by ABC class."""
    f = lake.seasonal_baseline_forecast.filter(F.col("predicted").isNotNull()).withColumn(
        "fold_month", F.trunc("business_date", "month"))
    first = f.agg(F.min("fold_month")).scalar()
    f = f.filter(F.col("fold_month") > first)
    abc = lake.abc_xyz.select("product_id", "abc")
    f = f.join(abc, "product_id", "left").withColumn("abc", F.coalesce("abc", F.lit("C")))
    by_class = _errors(f, ["fold_month", "abc"])
    pooled = _errors(f.withColumn("abc", F.lit("ALL")), ["fold_month", "abc"])
    return by_class.unionByName(pooled).filter(F.col("n") > 0)


def candidate_forecasts(lake) -> DataFrame:
    """Forecasts of simple candidate models derived from the feature store:
    one-day ahead trailing means and seasonal naive, seven-day ahead weekly
    naive and 28-row mean."""
    f = lake.demand_features.join(
        lake.seasonal_baseline_forecast.select("product_id", "business_date", F.col("predicted").alias("_seasonal")),
        ["product_id", "business_date"], "left")
    models = F.array(
        F.struct(F.lit(1).alias("horizon"), F.lit("ma7").alias("model"), F.col("mean_7").alias("predicted")),
        F.struct(F.lit(1).alias("horizon"), F.lit("ma28").alias("model"), F.col("mean_28").alias("predicted")),
        F.struct(F.lit(1).alias("horizon"), F.lit("naive_seasonal").alias("model"), F.col("_seasonal").alias("predicted")),
        F.struct(F.lit(7).alias("horizon"), F.lit("naive_weekly").alias("model"), F.col("lag_7").alias("predicted")),
        F.struct(F.lit(7).alias("horizon"), F.lit("ma28").alias("model"), F.col("mean_28").alias("predicted")))
    return f.select("product_id", "business_date", F.explode(models).alias("m")).select(
        "product_id", "business_date", "m.horizon", "m.model", "m.predicted")


def model_selection(lake, forecasts: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Best model per (product, horizon) by WAPE over all its points with
    actual demand > 0 (ties: model name). The chosen model's forecasts are
    written to ``out`` (default: a new folder beside the checkpoints)."""
    fc = forecasts if forecasts is not None else candidate_forecasts(lake)
    actual = lake.sales_days.groupBy("product_id", "business_date").agg(resum("qty").cast("double").alias("actual"))
    j = fc.join(actual, ["product_id", "business_date"]).filter(F.col("actual") > 0)
    err = F.abs(F.col("actual") - F.greatest(F.coalesce("predicted", F.lit(0.0)), F.lit(0.0)))
    m = j.groupBy("product_id", "horizon", "model").agg(
        (F.sum(err) / F.sum("actual") * 100).alias("wape"), F.count(F.lit(1)).alias("points"))
    best = latest_by(m, ["product_id", "horizon"], ["wape", "model"], pick="min")
    chosen = stored(best.select("product_id", F.col("horizon").cast("int").alias("horizon"), F.col("model").alias("best_model"),
                                F.round("wape", 2).alias("best_wape"), "points"), "chosen-models")
    best_forecasts(fc, chosen).write.mode("overwrite").parquet(out or scratch_dir(lake.spark, "best-forecasts"))
    return chosen


def best_forecasts(forecasts: DataFrame, selection: DataFrame) -> DataFrame:
    """Forecast rows of the chosen model per (product, horizon), clipped at 0."""
    s = selection.select("product_id", "horizon", F.col("best_model").alias("model"))
    return (forecasts.join(s, ["product_id", "horizon", "model"])
            .withColumn("predicted", F.greatest(F.coalesce("predicted", F.lit(0.0)), F.lit(0.0))))


def forecast_lookup(lake, product_id=None) -> DataFrame:
    """One product's baseline forecast rows with its error metrics (default:
    the product with the most forecast rows)."""
    f = lake.seasonal_baseline_forecast
    default = (f.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "product_id")
               .select("product_id").limit(1).scalar())
    pid = as_text(product_id, default)
    wape = forecast_error_report(lake, "product_id").filter(F.col("group_value") == pid).select("wape").scalar()
    return f.filter(F.col("product_id") == pid).select("business_date", "actual", "predicted", "method", wape.alias("wape"))


def forecast_sanity(lake) -> DataFrame:
    """Sanity counts on the baseline forecast table."""
    f = lake.seasonal_baseline_forecast
    g = f.agg(F.count(F.lit(1)).alias("rows_total"), F.count(F.when(F.col("predicted") < 0, 1)).alias("negative_predictions"),
              F.count(F.when(F.col("product_id").isNull(), 1)).alias("null_product"),
              F.count(F.when(F.col("business_date").isNull(), 1)).alias("null_date"),
              F.count(F.when(F.col("method").isNull(), 1)).alias("null_method"),
              F.count_distinct("product_id").alias("products"))
    return g.withColumn("enough_products", F.col("products") >= 100)


ABC_HISTORY_SCHEMA = "snapshot_month date, month date, product_id string, revenue double, abc string"
ALERT_HISTORY_SCHEMA = ("snapshot_date date, product_id string, daily_demand double, stock double, "
                        "days_to_stockout int, urgency string")
DORMANT_HISTORY_SCHEMA = ("snapshot_month date, product_id string, warehouse_id string, last_sale date, "
                          "days_without_sale int, never_sold boolean, stock double, dormant_class string")
ARCHIVE_SCHEMA = "archived_at timestamp, product_id string, business_date date, predicted double, method string"


def abc_history_append(lake, history: DataFrame | None = None) -> DataFrame:
    """Write-once monthly snapshot of the latest ABC month."""
    h = history if history is not None else lake.spark.createDataFrame([], ABC_HISTORY_SCHEMA)
    snap = lake.latest_abc.select("month", "product_id", "revenue", "abc")
    return append_once(h, snap, "snapshot_month", F.trunc(lake.as_of_col, "month"))


def alert_history_append(lake, history: DataFrame | None = None) -> DataFrame:
    """Write-once daily snapshot of the stock-out alerts."""
    h = history if history is not None else lake.spark.createDataFrame([], ALERT_HISTORY_SCHEMA)
    return append_once(h, lake.stockout_rule_alerts, "snapshot_date", lake.as_of_col)


def dormant_history_append(lake, history: DataFrame | None = None) -> DataFrame:
    """Write-once monthly snapshot of the dormant products."""
    h = history if history is not None else lake.spark.createDataFrame([], DORMANT_HISTORY_SCHEMA)
    return append_once(h, lake.dormant_products, "snapshot_month", F.trunc(lake.as_of_col, "month"))


def forecast_archive(lake, archived_at: datetime | None = None, archive: DataFrame | None = None) -> DataFrame:
    """Archive plus the whole baseline forecast stamped with ``archived_at``
    (default: midnight after as_of), unless that stamp is already there."""
    a = archive if archive is not None else lake.spark.createDataFrame([], ARCHIVE_SCHEMA)
    stamp = (F.lit(archived_at).cast("timestamp") if archived_at is not None
             else F.date_add(lake.as_of_col, 1).cast("timestamp"))
    snap = lake.seasonal_baseline_forecast.select("product_id", "business_date", "predicted", "method")
    return append_once(a, snap, "archived_at", stamp)


SERIES_SCHEMA = ("product_id string, horizon int, forecast double, lower double, upper double, "
                 "holdout_wape double, history_days int, method string")
HORIZONS = (7, 14, 30)
HOLDOUT_DAYS = 30
MIN_HISTORY_DAYS = 60

#: From a daily series and a number of days ahead to the forecast of each of them and the spread of one day's error.
Fitter = Callable[[np.ndarray, int], tuple[np.ndarray, float]]


def trend_and_weekday(history: np.ndarray, ahead: int) -> tuple[np.ndarray, float]:
    """Exponential smoothing of level and trend (Holt) on a weekday profile.

    The two smoothing rates are those of a small grid that would have forecast
    the series best, one day ahead each time.
    """
    day = np.arange(len(history) + ahead) % 7
    recent, mean = history[-56:], history[-56:].mean()
    profile = np.array([recent[day[len(history) - len(recent):len(history)] == k].mean() for k in range(7)]) / mean if mean > 0 else np.ones(7)
    profile = np.maximum(profile, 0.05)
    plain = history / profile[day[:len(history)]]
    best = None
    for rate in (0.05, 0.15, 0.4):
        for turn in (0.0, 0.02, 0.1):
            level, trend, errors = plain[:7].mean(), (plain[-28:].mean() - plain[:28].mean()) / max(len(plain) - 28, 1), []
            for value in plain:
                step = value - (level + trend)
                errors.append(step)
                level += trend + rate * step
                trend += turn * rate * step
            score = float(np.mean(np.square(errors[7:])))
            if best is None or score < best[0]:
                best = score, level, trend
    score, level, trend = best
    return np.maximum(level + trend * np.arange(1, ahead + 1), 0) * profile[day[len(history):]], float(np.sqrt(score))


def _forecast_one(pdf: pd.DataFrame, fitter: Fitter) -> pd.DataFrame:
    """Forecasts of one product's daily demand at all horizons, and the fitter's error on its last days."""
    names = [c.split()[0] for c in SERIES_SCHEMA.split(", ")]
    s = pdf.set_index(pd.to_datetime(pdf["business_date"]))["demand"].astype(float).resample("D").sum().to_numpy()
    if len(s) < MIN_HISTORY_DAYS or not s.sum():
        return pd.DataFrame(columns=names)
    train, test = s[:-HOLDOUT_DAYS], s[-HOLDOUT_DAYS:]
    wape = float(np.abs(test - fitter(train, HOLDOUT_DAYS)[0]).sum() / test.sum() * 100) if len(train) >= 28 and test.sum() > 0 else None
    days, spread = fitter(s, max(HORIZONS))
    rows = []
    for h in HORIZONS:
        total, band = float(days[:h].sum()), 1.96 * spread * np.sqrt(h)
        rows.append((pdf["product_id"].iloc[0], h, total, max(total - band, 0.0), total + band, wape, len(s), fitter.__name__))
    return pd.DataFrame(rows, columns=names)


def per_product_seasonal_forecast(lake, top: int = 50, fitter: Fitter = trend_and_weekday) -> DataFrame:
    """Per-series forecasts for the ``top`` products by revenue at horizons 7,
    14 and 30 days with intervals; short or all-zero series are skipped.
    ``fitter`` may be any function from a series to its next days."""
    rev = lake.sales_days.groupBy("product_id").agg(resum("line_total").alias("v"))
    chosen = top_n(rev, top, [F.col("v").desc(), F.col("product_id")]).select("product_id")
    demand = (lake.demand_features.select("product_id", "business_date", "demand")
              .join(chosen, "product_id", "left_semi"))
    return demand.groupBy("product_id").applyInPandas(lambda pdf: _forecast_one(pdf, fitter), SERIES_SCHEMA)
