"""Finance: expense proration, copying a month's expenses, and the daily
balance of revenue, cost of goods and operating expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.functions import clean_text, dsum, r
from shelfwise.plans.joins import join_ns
from shelfwise.plans.params import as_date


def _default_tenant(lake):
    """Scalar: the tenant with the most expense rows."""
    return (lake.raw("expenses").groupBy("tenant").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), "tenant").select("tenant").limit(1).scalar())


def _tenant(lake, tenant):
    return F.lit(tenant) if tenant is not None else _default_tenant(lake)


def expense_proration(lake, tenant=None, d0=None, d1=None) -> DataFrame:
    """Each month's expenses spread evenly over the month's days, for the
    days of [d0, d1] (default: the 365 days ending as_of)."""
    hi = as_date(d1, lake.as_of_col)
    lo = as_date(d0, F.date_sub(hi, 364))
    e = (lake.raw("expenses").filter((F.col("tenant") == _tenant(lake, tenant)) & F.col("amount").isNotNull())
         .dropDuplicates())
    m = e.groupBy("month").agg(dsum("amount").alias("_t"))
    first = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    m = m.select("_t", first.alias("_m0"), F.last_day(first).alias("_m1"))
    start, end = F.greatest("_m0", lo), F.least("_m1", hi)
    days = m.filter(start <= end).select("_t", "_m1", F.explode(F.sequence(start, end)).alias("d"))
    return days.select("d", (F.col("_t").cast("double") / F.dayofmonth("_m1")).alias("daily_expense"))


def copy_expenses(lake, tenant=None, src_month: str | None = None, dst_month: str | None = None,
                  ids: list[int] | None = None) -> DataFrame:
    """Rows to insert when copying ``src_month``'s expenses to ``dst_month``,
    skipping those already present there (default: the tenant's second-latest
    month copied to its latest)."""
    e = lake.raw("expenses").filter(F.col("tenant") == _tenant(lake, tenant))
    months = e.select("month").distinct()
    latest = months.agg(F.max("month")).scalar()
    second = months.filter(F.col("month") < latest).agg(F.max("month")).scalar()
    src = F.lit(src_month) if src_month else second
    dst = F.lit(dst_month) if dst_month else latest
    s = e.filter(F.col("month") == src)
    if ids:
        s = s.filter(F.col("expense_id").isin(list(ids)))
    s = s.select("expense_id", "category", clean_text("description").alias("description"), "amount")
    groups = s.groupBy("category", "description", "amount").agg(F.min("expense_id").alias("source_expense_id"))
    present = (e.filter(F.col("month") == dst)
               .select("category", clean_text("description").alias("description"), "amount").distinct())
    keep = join_ns(groups, present, ["category", "description", "amount"], "left_anti")
    return keep.select("source_expense_id", "category", "description", "amount", dst.alias("month"))


def daily_balance(lake, tenant=None, d0=None, d1=None) -> DataFrame:
    """Continuous daily balance over [d0, d1] (default: the 90 days ending
    as_of), capped at the latest valid sale."""
    last_sale = lake.valid_lines.agg(F.max("business_date")).scalar()
    hi = F.least(as_date(d1, lake.as_of_col), last_sale)
    lo = as_date(d0, F.date_sub(as_date(d1, lake.as_of_col), 89))
    el = lake.effective_line_cost.filter((F.col("business_date") >= lo) & (F.col("business_date") <= hi))
    s = el.groupBy(F.col("business_date").alias("d")).agg(
        dsum("line_total").alias("_rev"), F.sum((F.col("effective_cost") * F.col("qty")).cast("decimal(18,4)")).alias("_cogs"))
    ex = expense_proration(lake, tenant, lo, hi)
    days = lake.spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("d"))
    t = days.join(s, "d", "left").join(ex, "d", "left")
    rev = F.round(F.coalesce("_rev", F.lit(0)), 2)
    cogs = F.round(F.coalesce("_cogs", F.lit(0)), 2)
    exp = F.round(F.coalesce(F.col("daily_expense"), F.lit(0.0)), 2).cast("decimal(18,2)")
    t = t.select("d", rev.alias("revenue"), cogs.alias("cogs"), exp.alias("expenses"))
    t = t.withColumn("gross", F.col("revenue") - F.col("cogs")).withColumn("net", F.col("gross") - F.col("expenses"))
    # One row per day of a caller-bounded range: a small ordered window.
    w = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    pct = lambda c: F.when(F.col("revenue") != 0, F.round(F.col(c).cast("double") / F.col("revenue").cast("double") * 100, 1))
    return t.select("d", *[F.col(c).cast("double").alias(c) for c in ("revenue", "cogs", "expenses", "gross", "net")],
                    pct("gross").alias("gross_margin_pct"), pct("net").alias("net_margin_pct"),
                    F.sum("net").over(w).cast("double").alias("balance"))
