"""Purchase analytics over valid purchase documents and lines: supplier
concentration (HHI, top-N shares), monthly reports, per-supplier and
per-day documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.functions import clean_code, dsum, r
from shelfwise.operators import latest_by, running_total
from shelfwise.plans.marts import month_of
from shelfwise.plans.params import as_date, as_text
from shelfwise.plans.silver import LINE_KEY, latest_purchase_lines


def _range(lake, d0, d1):
    hi = as_date(d1, lake.as_of_col)
    lo = as_date(d0, F.date_sub(hi, 364))
    return lo, hi


def supplier_concentration(lake, d0=None, d1=None) -> DataFrame:
    """Per supplier purchase totals, share, rhythm and dependent sales over
    [d0, d1] (default: the 365 days ending as_of), with HHI, top-N shares and
    a risk class."""
    lo, hi = _range(lake, d0, d1)
    docs = lake.valid_purchase_docs.filter((F.col("business_date") >= lo) & (F.col("business_date") <= hi)
                                           & F.col("supplier_id").isNotNull())
    s = docs.groupBy("supplier_id").agg(
        F.round(dsum("doc_total"), 2).alias("_t"), F.count(F.lit(1)).alias("docs"),
        F.min("business_date").alias("first_purchase"), F.max("business_date").alias("last_purchase"),
        F.count_distinct("business_date").alias("_days"))
    # The supplier that last delivered each product (up to d1) earns its sales.
    pl = (lake.valid_purchase_lines.filter(F.col("business_date") <= hi)
          .select("product_id", "business_date", "doc_id", "doc_class", "item", "supplier_id"))
    last_sup = latest_by(pl, ["product_id"], ["business_date", "doc_id", "doc_class", "item"]).select("product_id", "supplier_id")
    sales = (lake.valid_lines.filter((F.col("business_date") >= lo) & (F.col("business_date") <= hi))
             .groupBy("product_id").agg(dsum("line_total").alias("_st")))
    dep = sales.join(last_sup, "product_id").groupBy("supplier_id").agg(F.sum("_st").alias("_dep"))
    s = s.join(dep, "supplier_id", "left")
    ranked = running_total(s, "_t", [F.col("_t").desc(), F.col("supplier_id").asc()], rank_col="_rank",
                           cum_col="_cum", total_col="_grand")
    share = F.col("_t").cast("double") / F.col("_grand").cast("double")
    ranked = ranked.withColumn("share", share)
    # HHI and top-N shares in one aggregation, read back as one scalar struct.
    topk = lambda k: F.round(F.sum(F.when(F.col("_rank") <= k, F.col("share"))) * 100, 2)
    agg = ranked.agg(F.struct(F.round(F.sum(F.pow(F.col("share") * 100, 2)), 1).alias("hhi"),
                              topk(1).alias("t1"), topk(3).alias("t3"), topk(5).alias("t5"))).scalar()
    hhi = agg["hhi"]
    top = {1: agg["t1"], 3: agg["t3"], 5: agg["t5"]}.get

    gap = F.when(F.col("_days") > 1, F.round(F.datediff("last_purchase", "first_purchase") / (F.col("_days") - 1), 1))
    return ranked.select(
        "supplier_id", F.col("_t").cast("double").alias("total"), "share", "docs", "first_purchase", "last_purchase",
        gap.alias("mean_gap_days"), r(F.coalesce(F.col("_dep"), F.lit(0))).alias("dependent_revenue"),
        hhi.alias("hhi"), top(1).alias("top1"), top(3).alias("top3"), top(5).alias("top5"),
        F.when(hhi > 2500, "alto").when(hhi > 1500, "medio").otherwise("bajo").alias("risk"))


def purchases_monthly_report(lake) -> DataFrame:
    """Monthly purchase totals with the month's top 10 suppliers and top 15
    products."""
    d = lake.valid_purchase_docs.withColumn("month", month_of("business_date"))
    m = d.groupBy("month").agg(F.round(dsum("doc_total"), 2).cast("double").alias("total"),
                               F.count(F.lit(1)).alias("docs"), F.count_distinct("supplier_id").alias("suppliers"))
    sup = (d.filter(F.col("supplier_id").isNotNull()).groupBy("month", "supplier_id")
           .agg(dsum("doc_total").alias("v")))
    sup = (sup.withColumn("k", F.row_number().over(Window.partitionBy("month").orderBy(F.col("v").desc(), "supplier_id")))
           .filter(F.col("k") <= 10).groupBy("month")
           .agg(F.transform(F.array_sort(F.collect_list(F.struct("k", "supplier_id"))), lambda x: x["supplier_id"])
                .alias("top_suppliers")))
    pr = (lake.valid_purchase_lines.withColumn("month", month_of("business_date"))
          .groupBy("month", "product_id").agg(dsum("line_total").alias("v")))
    pr = (pr.withColumn("k", F.row_number().over(Window.partitionBy("month").orderBy(F.col("v").desc_nulls_last(), "product_id")))
          .filter(F.col("k") <= 15).groupBy("month")
          .agg(F.transform(F.array_sort(F.collect_list(F.struct("k", "product_id"))), lambda x: x["product_id"])
               .alias("top_products")))
    empty = F.array().cast("array<string>")
    return (m.join(sup, "month", "left").join(pr, "month", "left")
            .select("month", "total", "docs", "suppliers", F.coalesce("top_suppliers", empty).alias("top_suppliers"),
                    F.coalesce("top_products", empty).alias("top_products")))


def purchases_by_supplier(lake, d0=None, d1=None) -> DataFrame:
    """Purchase documents, total and first/last date per supplier in a range
    (default: the 365 days ending as_of)."""
    lo, hi = _range(lake, d0, d1)
    d = lake.valid_purchase_docs.filter((F.col("business_date") >= lo) & (F.col("business_date") <= hi))
    return d.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("docs"), r(dsum("doc_total")).alias("total"),
                                        F.min("business_date").alias("first_purchase"),
                                        F.max("business_date").alias("last_purchase"))


def purchases_day_nested(lake, day=None) -> DataFrame:
    """Purchase documents of one day (default: the latest purchase date) with
    nested lines, including lines whose document header is missing."""
    docs = lake.clean_purchase_docs
    d = as_date(day, docs.agg(F.max("business_date")).scalar())
    lines = latest_purchase_lines(lake.raw("purchase_lines"))
    keyed = lines.join(docs.select("doc_id", "doc_class", "business_date", F.lit(True).alias("_h")),
                       ["doc_id", "doc_class"], "left")
    keyed = keyed.withColumn("line_date", F.coalesce("business_date", "ingest_date"))
    day_lines = keyed.filter(F.col("line_date") == d)
    nested = day_lines.groupBy("doc_id", "doc_class").agg(
        F.array_sort(F.collect_list(F.struct("item", "product_id", "qty", "unit_cost", "line_total"))).alias("_l"),
        F.round(dsum("line_total"), 2).alias("_sum"))
    heads = docs.filter(F.col("business_date") == d).select("doc_id", "doc_class", "supplier_id", "status", "doc_total")
    j = heads.withColumn("has_header", F.lit(True)).join(nested, ["doc_id", "doc_class"], "full")
    item_t = "struct<product_id:string,item:int,qty:double,unit_cost:double,line_total:double>"
    lines_col = F.transform(F.coalesce("_l", F.array()), lambda s: F.struct(
        s["product_id"].alias("product_id"), s["item"].alias("item"), s["qty"].alias("qty"),
        s["unit_cost"].alias("unit_cost"), s["line_total"].alias("line_total")))
    return j.select("doc_id", "doc_class", F.coalesce("has_header", F.lit(False)).alias("has_header"), "supplier_id",
                    "status", F.coalesce(F.col("doc_total"), F.col("_sum").cast("double")).alias("doc_total"),
                    F.coalesce(lines_col, F.array().cast(f"array<{item_t}>")).alias("lines"))


def supplier_documents(lake, supplier_id=None, d0=None, d1=None) -> DataFrame:
    """One supplier's purchases in a range rolled up per product (default:
    the largest supplier of the 365 days ending as_of)."""
    lo, hi = _range(lake, d0, d1)
    pl = lake.valid_purchase_lines.filter((F.col("business_date") >= lo) & (F.col("business_date") <= hi))
    default = (pl.filter(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(dsum("line_total").alias("v"))
               .orderBy(F.col("v").desc(), "supplier_id").select("supplier_id").limit(1).scalar())
    sid = as_text(supplier_id, default)
    g = pl.filter(F.col("supplier_id") == sid).groupBy("product_id").agg(
        dsum("qty").alias("_q"), F.round(dsum("line_total"), 2).alias("_v"),
        F.count_distinct("doc_id", "doc_class").alias("docs"), F.max("business_date").alias("last_date"))
    return g.select("product_id", F.col("_q").cast("double").alias("qty"), F.col("_v").cast("double").alias("value"),
                    "docs", "last_date",
                    F.when(F.col("_q") != 0, F.round(F.col("_v").cast("double") / F.col("_q").cast("double"), 2)).alias("avg_cost"))
