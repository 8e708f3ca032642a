"""How products develop over time: class changes, dormant spells, stock by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.functions import dsum
from shelfwise.plans.marts import month_of
from shelfwise.plans.rebuild import read_table, write_table
from shelfwise.session import scratch_dir


def abc_class_migration(lake) -> DataFrame:
    """Per month, how many products moved from each ABC class to each, with
    their revenue before and after; 'none' where a product has no class."""
    now = lake.abc_monthly.select("month", "product_id", "abc", "revenue")
    before = now.select(F.add_months("month", 1).alias("month"), "product_id", F.col("abc").alias("from_class"),
                        F.col("revenue").alias("prev_revenue"))
    span = now.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    none = lambda c: F.coalesce(c, F.lit("none"))
    money = lambda c: F.round(F.coalesce(dsum(c), F.lit(0)), 2).cast("double").alias(c)
    return (before.join(now, ["month", "product_id"], "full")
            .where((F.col("month") > span.select("first").scalar()) & (F.col("month") <= span.select("last").scalar()))
            .groupBy("month", none("from_class").alias("from_class"), none("abc").alias("to_class"))
            .agg(F.count(F.lit(1)).alias("products"), money("prev_revenue"), money("revenue")))


def dormancy_spells(lake, days: int = 90) -> DataFrame:
    """Every unbroken run of dates on which a product's latest sale lay more
    than ``days`` days back, with the sale that ended it (null: still dormant)."""
    sold = lake.valid_lines.select("product_id", F.col("business_date").alias("last_sale")).distinct()
    resumed = F.lead("last_sale").over(Window.partitionBy("product_id").orderBy("last_sale"))
    start = F.date_add("last_sale", days + 1)
    length = F.datediff(F.coalesce("resumed_on", F.date_add(lake.as_of_col, 1)), start)
    return (sold.withColumn("resumed_on", resumed)
            .select("product_id", start.alias("dormant_from"), "last_sale", "resumed_on", length.alias("dormant_days"))
            .where("dormant_days > 0"))


def stock_months(lake) -> DataFrame:
    """Month-by-month stock of every product and warehouse, without gaps from
    the first movement on: opening, closing and mean stock, days out of stock
    and days that the stock would last.

    Stock is constant between two movements, so each such span weighs its days;
    no row per day is made. Months with movements are summed up first, and the
    months between them are filled in last, as nothing happens in them: the many
    filled rows are neither grouped nor dealt out again.
    """
    key = ["product_id", "warehouse_id"]
    qty, day = F.coalesce("qty", F.lit(0.0)), F.col("business_date")
    sale = F.when(F.col("doc_name") == "FACTURA DE VENTA", qty)
    daily = lake.clean_stock_moves.groupBy(*key, "business_date").agg(dsum(qty).alias("net"), (-dsum(sale)).alias("sold"))
    line = Window.partitionBy(*key).orderBy("business_date")
    total = lambda last: F.round(F.sum("net").over(line.rowsBetween(Window.unboundedPreceding, last)), 3)
    spans = daily.select(*key, day.alias("since"), F.lead(day).over(line).alias("next"), total(-1).alias("before"), total(0).alias("stock"), "sold")
    length = F.datediff(F.least(F.coalesce("next", F.date_add(lake.as_of_col, 1)), F.date_add(F.last_day("since"), 1)), "since")
    moved = (spans.withColumn("length", length).groupBy(*key, month_of("since").alias("moved"))
             .agg(F.min("since").alias("first"), F.max_by("next", "since").alias("next"), F.min_by("before", "since").alias("before"),
                  F.max_by("stock", "since").alias("closing"), F.sum("length").alias("days"), F.sum(F.col("stock") * F.col("length")).alias("stock_days"),
                  F.sum(F.when(F.col("stock") <= 0, F.col("length")).otherwise(0)).alias("days_out"), F.sum("sold").alias("sold")))
    until = F.coalesce(F.add_months(month_of("next"), -1), F.trunc(lake.as_of_col, "month"))
    months = moved.select("*", F.explode(F.sequence("moved", until, F.expr("interval 1 month"))).alias("month"))
    # The stock that a month begins with lasts until its first movement, or all month; before a pair's first movement there is none.
    own = F.col("month") == F.col("moved")
    opening = F.when(own, F.col("before")).otherwise(F.col("closing"))
    idle = F.when(own, F.when(F.col("before").isNull(), 0).otherwise(F.datediff("first", "month"))).otherwise(
        F.datediff(F.least(F.last_day("month"), lake.as_of_col), "month") + 1)
    of_month = lambda c: F.when(own, F.col(c)).otherwise(0)
    months = months.select(
        "month", *key, F.coalesce(opening, F.lit(0)).alias("opening"), "closing", (of_month("days") + idle).cast("int").alias("days"),
        (of_month("stock_days") + F.coalesce(opening * idle, F.lit(0))).alias("stock_days"),
        (of_month("days_out") + F.when(opening <= 0, idle).otherwise(0)).cast("int").alias("days_out"), of_month("sold").alias("sold"))
    avg, units = F.round(F.col("stock_days") / F.col("days"), 4).cast("double"), F.round(F.coalesce("sold", F.lit(0)), 3).cast("double")
    return months.select("month", *key, "days", F.col("opening").cast("double").alias("opening"),
                         F.col("closing").cast("double").alias("closing"), avg.alias("avg_stock"), "days_out", units.alias("units_sold"),
                         F.when(units > 0, F.col("days") * avg / units).alias("days_in_stock"))


def stock_month_history(lake, out: str | None = None) -> DataFrame:
    """The stock by month (:func:`stock_months`), written by month to ``out``
    (default: a new folder beside the checkpoints), where months produced
    before are replaced."""
    result = stock_months(lake)
    out = out or scratch_dir(lake.spark, "stock-months")
    write_table(result, out, "month")
    return read_table(lake.spark, out, result)
