"""Reports over a calendar: trading days, months in detail, purchases by day, categories over a date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfwise.defaults import MIN_BUSINESS_DATE
from shelfwise.functions import dsum, payment_label
from shelfwise.plans.marts import month_of
from shelfwise.plans.params import as_date, month_start
from shelfwise.plans.rebuild import read_table, write_table
from shelfwise.plans.silver import dim_calendar
from shelfwise.session import scratch_dir


def _amount(total: Column, digits: int = 2) -> Column:
    return F.round(F.coalesce(total, F.lit(0)), digits).cast("double")


def _share(part: Column, whole: Column) -> Column:
    """Percentage with two decimals, null if there is no positive whole."""
    return F.when(whole > 0, F.round(part * 100 / whole, 2).cast("double"))


def trading_calendar(lake, out: str | None = None) -> DataFrame:
    """Every date with weekend and national-holiday flags and its valid sales.
    The calendar itself is written as the dimension dim_calendar under ``out``
    (default: a new folder beside the checkpoints)."""
    days = dim_calendar(lake.spark, MIN_BUSINESS_DATE, F.date_add(lake.as_of_col, 365))
    path = f"{out or scratch_dir(lake.spark, 'calendar')}/dim_calendar"
    write_table(days, path)
    days = read_table(lake.spark, path, days)
    sales = lake.valid_headers.groupBy("business_date").agg(F.count(F.lit(1)).alias("docs"), dsum("doc_total").alias("total"))
    return days.join(sales, "business_date", "left").select(
        "business_date", "year", "quarter", "month", F.col("day").alias("day_of_month"), F.dayofweek("business_date").alias("day_of_week"),
        "month_name", "day_name", "is_weekend", "is_holiday", F.coalesce("docs", F.lit(0)).alias("docs"), _amount(F.col("total")).alias("revenue"))


def purchases_daily_series(lake, month=None) -> DataFrame:
    """Purchased amount and documents per date, with the month's running total."""
    docs = lake.valid_purchase_docs
    if month is not None:
        docs = docs.where(month_of("business_date") == month_start(month))
    days = docs.groupBy("business_date").agg(F.coalesce(dsum("doc_total"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("docs"))
    so_far = Window.partitionBy(month_of("business_date")).orderBy("business_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("business_date", _amount(F.col("total")).alias("total"), "docs", _amount(F.sum("total").over(so_far)).alias("month_to_date"))


def month_detail(lake, month=None) -> DataFrame:
    """One row on a sales month (default: that of as_of): revenue, margin with
    cost fallback, best and worst day, the ten top sellers and the payment mix."""
    first = month_start(month, lake.as_of_col)
    inside = month_of("business_date") == first
    docs = lake.valid_headers.where(inside)
    total = docs.agg(dsum("doc_total")).scalar()

    def ranked(code: str, blank: str, fields: list[Column], most: int | None = None) -> Column:
        groups = docs.groupBy(F.coalesce(code, F.lit(blank)).alias("code")).agg(
            F.coalesce(dsum("doc_total"), F.lit(0)).alias("sum"), F.count(F.lit(1)).alias("docs"))
        groups = groups.orderBy(F.desc("sum"), "code").limit(most) if most else groups
        row = F.struct(*fields, _amount(F.col("sum")).alias("revenue"), "docs", _share(F.col("sum"), total).alias("share_pct"))
        rows = groups.select(F.struct((-F.col("sum")).alias("order"), "code", row.alias("row")).alias("entry"))
        return rows.agg(F.array_sort(F.collect_list("entry")).alias("entries")).select("entries.row").scalar()

    days = docs.groupBy("business_date").agg(F.coalesce(dsum("doc_total"), F.lit(0)).alias("sum")).agg(
        F.min_by("business_date", F.struct(-F.col("sum"), "business_date")).alias("best"),
        F.min_by("business_date", F.struct("sum", "business_date")).alias("worst"))
    lines = lake.effective_line_cost.where(inside).agg(
        F.coalesce(dsum("line_total"), F.lit(0)).alias("sold"), F.coalesce(dsum(F.col("effective_cost") * F.col("qty")), F.lit(0)).alias("cost"))
    margin = lines.select(F.col("sold") - F.col("cost")).scalar()
    return lake.spark.range(1).select(
        first.alias("month"), _amount(total).alias("revenue"), docs.agg(F.count(F.lit(1))).scalar().alias("docs"), _amount(margin).alias("margin"),
        _share(margin, lines.select("sold").scalar()).alias("margin_pct"), days.select("best").scalar().alias("best_day"),
        days.select("worst").scalar().alias("worst_day"), ranked("seller_id", "SIN_ASIGNAR", [F.col("code").alias("seller")], 10).alias("sellers"),
        ranked("payment_id", "SIN_COD", [F.col("code").alias("payment_code"), payment_label("code").alias("payment_label")]).alias("payments"))


def category_performance(lake, d0=None, d1=None) -> DataFrame:
    """Per category over [d0, d1] (default: the 30 days ending as_of): units,
    revenue, share and margin, beside the stock and capital it holds now."""
    hi = as_date(d1, lake.as_of_col)
    lo = as_date(d0, F.date_sub(hi, 29))
    sales = (lake.effective_line_cost.where((F.col("business_date") >= lo) & (F.col("business_date") <= hi)).groupBy("product_id")
             .agg(dsum("qty").alias("units"), dsum("line_total").alias("revenue"), dsum("margin").alias("margin"), F.lit(1).alias("sold")))
    stock = lake.current_stock_flow.select("product_id", F.greatest("stock", F.lit(0.0)).alias("stock"))
    value = F.col("stock") * F.coalesce("last_cost", F.lit(0.0))
    stock = stock.join(lake.last_purchase_cost.select("product_id", "last_cost"), "product_id", "left").select("product_id", "stock", value.alias("value"))
    products = lake.dim_product.select("product_id", "category_id", F.lit(1).alias("listed"))
    total = sales.agg(F.sum("revenue")).scalar()
    groups = (products.join(sales, "product_id", "full").join(stock, "product_id", "full")
              .groupBy(F.coalesce(F.nullif("category_id", F.lit("")), F.lit("SIN_CATEGORIA")).alias("category_id"))
              .agg(F.count("listed").alias("products"), F.count("sold").alias("sold"), *[F.sum(c).alias(c) for c in ("units", "revenue", "margin")],
                   dsum("stock").alias("stock"), dsum("value").alias("value")))
    return groups.where("products > 0 or sold > 0").select(
        "category_id", "products", _amount(F.col("units"), 3).alias("units"), _amount(F.col("revenue")).alias("revenue"),
        F.when(total != 0, _amount(F.col("revenue") * 100 / total)).otherwise(0.0).alias("share_pct"), _amount(F.col("margin")).alias("margin"),
        _amount(F.col("stock")).alias("stock_units"), _amount(F.col("value")).alias("stock_value"))
