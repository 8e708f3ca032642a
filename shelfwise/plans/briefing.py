"""Inputs of the daily briefing, assistant KPI tools and the executive
dashboard, as long tables (section, item, value) built from the marts; the
number check of generated text; and the one-day drill-downs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from shelfwise.functions import dsum, payment_label, r, resum
from shelfwise.operators import top_n
from shelfwise.plans import silver
from shelfwise.plans.params import as_date

ITEM_SCHEMA = "section string, rank int, item string, value double"


def _items(section: str, df: DataFrame, item: str, value: str, rank: str | None = None) -> DataFrame:
    return df.select(F.lit(section).alias("section"),
                     (F.col(rank) if rank else F.lit(None)).cast("int").alias("rank"),
                     F.col(item).cast("string").alias("item"), F.col(value).cast("double").alias("value"))


def _kpis(section: str, lake, pairs: list[tuple[str, F.Column]]) -> DataFrame:
    return lake.spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(section).alias("section"), F.lit(None).cast("int").alias("rank"), F.lit(k).alias("item"),
                 v.cast("double").alias("value")) for k, v in pairs])).alias("c")).select("c.*")


def _day_totals(lake, d):
    return _totals(lake.header_days.filter(F.col("business_date") == d))


def _totals(days: DataFrame):
    """Revenue and number of documents of the days, from one scan."""
    both = days.agg(F.struct(F.round(F.coalesce(resum("revenue"), F.lit(0)), 2).alias("revenue"),
                             F.coalesce(F.sum("docs"), F.lit(0)).alias("docs"))).scalar()
    return both["revenue"], both["docs"]


def _pct_change(a, b):
    return F.when(b != 0, F.round((a - b).cast("double") / b.cast("double") * 100, 1))


def daily_briefing_context(lake, day=None) -> DataFrame:
    """KPIs of a day (default: the last sales day) against the day before and
    the same weekday a week earlier, top 5 products, 5 most urgent alerts,
    products that sold after more than 90 days without a sale, and the top seller."""
    d = as_date(day, lake.header_days.agg(F.max("business_date")).scalar())
    rev, docs = _day_totals(lake, d)
    prev_rev, _ = _day_totals(lake, F.date_sub(d, 1))
    week_rev, _ = _day_totals(lake, F.date_sub(d, 7))
    kpi = _kpis("kpi", lake, [("revenue", rev), ("docs", docs), ("avg_ticket", F.round(F.try_divide(rev, docs), 2)),
                              ("vs_prev_day_pct", _pct_change(rev, prev_rev)),
                              ("vs_same_weekday_pct", _pct_change(rev, week_rev))])
    prods = (lake.sales_days.filter(F.col("business_date") == d)
             .groupBy("product_id").agg(resum("line_total").alias("v")))
    top = _items("top_product", top_n(prods, 5, [F.col("v").desc(), F.col("product_id")]), "product_id", "v", "rank")
    al = top_n(lake.stockout_rule_alerts.filter(F.col("urgency") == "alta"), 5,
               [F.col("days_to_stockout"), F.col("product_id")])
    alerts = _items("critical_alert", al, "product_id", "days_to_stockout", "rank")
    before = lake.sales_days.filter(F.col("business_date") < d).groupBy("product_id").agg(F.max("business_date").alias("_last"))
    dorm = before.filter(F.datediff(d, "_last") > 90).join(prods, "product_id")
    dormant = _items("dormant_sold_today", dorm, "product_id", "v")
    sellers = (lake.valid_headers.filter((F.col("business_date") == d) & F.col("seller_id").isNotNull())
               .groupBy("seller_id").agg(dsum("doc_total").alias("v")))
    seller = _items("top_seller", top_n(sellers, 1, [F.col("v").desc(), F.col("seller_id")]), "seller_id", "v", "rank")
    return reduce(DataFrame.unionByName, [kpi, top, alerts, dormant, seller]).withColumn("business_date", d)


def kpi_tools(lake) -> DataFrame:
    """The ten assistant KPI tools evaluated at the latest sales day:
    day and month KPIs, top products of day/week/month, dormant count, alert
    counts by urgency, seller ranking, inventory value and period
    comparison, ABC distribution."""
    d = lake.header_days.agg(F.max("business_date")).scalar()
    m0 = F.trunc(d, "month")
    rev, docs = _day_totals(lake, d)
    in_month = (F.col("business_date") >= m0) & (F.col("business_date") <= d)
    mrev, mdocs = _totals(lake.header_days.filter(in_month))
    pm = F.add_months(m0, -1)
    prev_rev, _ = _totals(lake.header_days.filter((F.col("business_date") >= pm) & (F.col("business_date") <= F.add_months(d, -1))))
    parts = [_kpis("day_kpis", lake, [("revenue", rev), ("docs", docs)]),
             _kpis("month_kpis", lake, [("revenue", mrev), ("docs", mdocs)]),
             _kpis("period_comparison", lake, [("month_to_date", mrev), ("prev_month_same_days", prev_rev),
                                                ("change_pct", _pct_change(mrev, prev_rev))])]
    for name, lo in (("top_day", d), ("top_week", F.date_sub(d, 6)), ("top_month", m0)):
        p = (lake.sales_days.filter((F.col("business_date") >= lo) & (F.col("business_date") <= d))
             .groupBy("product_id").agg(resum("line_total").alias("v")))
        parts.append(_items(name, top_n(p, 5, [F.col("v").desc(), F.col("product_id")]), "product_id", "v", "rank"))
    dorm = lake.dormant_products.filter(~F.col("never_sold"))
    parts.append(_kpis("dormant", lake, [("products", dorm.agg(F.count_distinct("product_id")).scalar())]))
    parts.append(_items("alerts", lake.stockout_rule_alerts.groupBy("urgency").agg(F.count(F.lit(1)).alias("n")),
                        "urgency", "n"))
    s = (lake.valid_headers.filter(in_month & F.col("seller_id").isNotNull()).groupBy("seller_id").agg(dsum("doc_total").alias("v")))
    parts.append(_items("sellers", top_n(s, 5, [F.col("v").desc(), F.col("seller_id")]), "seller_id", "v", "rank"))
    inv = lake.current_stock_latest.join(lake.last_purchase_cost, "product_id", "left").agg(
        F.round(F.sum(F.greatest(F.coalesce("stock", F.lit(0.0)), F.lit(0.0)) * F.coalesce("last_cost", F.lit(0.0))), 2)).scalar()
    parts.append(_kpis("inventory_value", lake, [("value", inv)]))
    parts.append(_items("abc_distribution", lake.latest_abc.groupBy("abc").agg(F.count(F.lit(1)).alias("n")), "abc", "n"))
    return reduce(DataFrame.unionByName, parts)


def executive_tiles(lake) -> DataFrame:
    """Twelve dashboard tiles as (section, rank, item, value) rows."""
    d = lake.header_days.agg(F.max("business_date")).scalar()
    m0 = F.trunc(d, "month")
    rev, docs = _day_totals(lake, d)
    stock = lake.current_stock_latest.groupBy("product_id").agg(F.sum("stock").alias("s"))
    in_stock = stock.filter(F.col("s") > 0).agg(F.count(F.lit(1))).scalar()
    abc = lake.latest_abc.groupBy("abc").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("v"))
    month = lake.header_days.filter((F.col("business_date") >= m0) & (F.col("business_date") <= d))
    month_line = month.select("business_date", F.col("revenue").alias("v"))
    top_p = lake.sales_days.groupBy("product_id").agg(resum("line_total").alias("v"))
    top_c = (lake.valid_headers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(dsum("doc_total").alias("v")))
    wh = lake.current_stock_latest.groupBy("warehouse_id").agg(F.sum(F.greatest("stock", F.lit(0.0))).alias("v"))
    dorm = (lake.dormant_products.filter(~F.col("never_sold")).groupBy("product_id")
            .agg(F.max("days_without_sale").alias("days")))
    return reduce(DataFrame.unionByName, [
        _kpis("day_sales", lake, [("revenue", rev)]),
        _kpis("day_docs", lake, [("docs", docs)]),
        _kpis("products_in_stock", lake, [("products", in_stock)]),
        _items("class_counts", abc, "abc", "n"),
        _items("month_line", month_line.withColumn("k", F.date_format("business_date", "yyyy-MM-dd")), "k", "v"),
        _items("top_products", top_n(top_p, 10, [F.col("v").desc(), F.col("product_id")]), "product_id", "v", "rank"),
        _items("top_customers", top_n(top_c, 5, [F.col("v").desc(), F.col("customer_id")]), "customer_id", "v", "rank"),
        _items("stock_per_warehouse", wh.fillna({"warehouse_id": "SIN_BODEGA"}), "warehouse_id", "v"),
        _items("dormant_top", top_n(dorm, 10, [F.col("days").desc(), F.col("product_id")]), "product_id", "days", "rank"),
        _items("abc_split", abc, "abc", "v"),
        _kpis("month_sales", lake, [("revenue", month_line.agg(F.sum("v")).scalar())]),
        _kpis("month_docs", lake, [("docs", _totals(month)[1])]),
    ])


NUMBER_PATTERN = r"-?\d+(?:[.,]\d+)?"


def render_briefing(context: DataFrame) -> DataFrame:
    """Plain-text briefing lines rendered from the briefing context (one per
    section), the text whose figures are then checked."""
    return (context.filter(F.col("value").isNotNull())
            .groupBy("section").agg(F.array_join(F.array_sort(F.collect_list(F.format_string("%.2f", "value"))), ", ")
                                    .alias("figures"))
            .select(F.col("section").alias("text_id"), F.concat_ws(": ", "section", "figures").alias("text")))


def unsupported_numbers(lake, texts: DataFrame | None = None, context: DataFrame | None = None,
                        tolerance: float = 0.02) -> DataFrame:
    """Numbers of generated texts that match no context number within
    ``tolerance``. By default the briefing written for the sales day before is
    held against the latest context: what it lists is out of date. The match is a band join on value buckets (the tolerance
    wide), never a comparison of every pair."""
    ctx = context if context is not None else daily_briefing_context(lake)
    if texts is None:
        days = lake.header_days.select("business_date")
        before = days.filter(F.col("business_date") < days.agg(F.max("business_date")).scalar()).agg(F.max("business_date")).scalar()
        texts = render_briefing(daily_briefing_context(lake, before))
    txt = texts
    nums = (txt.select("text_id", F.explode(F.regexp_extract_all("text", F.lit(NUMBER_PATTERN), 0)).alias("token"))
            .withColumn("number", F.regexp_replace("token", ",", ".").cast("double")))
    known = ctx.select(F.col("value").alias("known")).filter(F.col("known").isNotNull()).distinct()
    known = known.withColumn("bucket", F.floor(F.col("known") / tolerance))
    probe = nums.withColumn("bucket", F.explode(F.array(*[F.floor(F.col("number") / tolerance) + k for k in (-1, 0, 1)])))
    hits = (probe.join(known, "bucket").filter(F.abs(F.col("number") - F.col("known")) <= tolerance + 1e-9)
            .select("text_id", "token").distinct())
    return nums.join(hits, ["text_id", "token"], "left_anti").select("text_id", "token", "number")


def day_detail(lake, day=None) -> DataFrame:
    """One sales day (default: the latest) in full: section, rank, item, name,
    value, docs, qty.

    Sections: kpi (revenue, tickets, margin with cost fallback, comparisons
    with 7, 30 and 365 days earlier in percent), hour (hours with sales),
    product (all products sold), seller (the ten with most revenue) and payment.
    """
    d = as_date(day, lake.header_days.agg(F.max("business_date")).scalar())
    h = lake.valid_headers.filter(F.col("business_date") == d)
    el = lake.effective_line_cost.filter(F.col("business_date") == d)
    rev, docs = _day_totals(lake, d)
    sums = el.agg(dsum("line_total").alias("sales"), F.sum((F.col("effective_cost") * F.col("qty")).cast("decimal(18,4)")).alias("cost"),
                  F.count(F.lit(1)).alias("lines"), F.count_distinct("product_id").alias("products"))
    margin = F.col("sales") - F.col("cost")
    figures = {"revenue": rev, "docs": docs, "avg_ticket": F.round(F.try_divide(rev, docs), 2), "max_ticket": h.agg(F.max("doc_total")).scalar(),
               "items_per_doc": F.round(F.try_divide(F.col("lines"), docs), 2), "products": F.col("products"),
               "sellers": h.agg(F.count_distinct("seller_id")).scalar(), "cost": F.round("cost", 2), "gross_margin": F.round(margin, 2),
               "margin_pct": F.round(F.try_divide(margin.cast("double"), F.col("sales").cast("double")) * 100, 1),
               **{f"vs_{k}d_pct": _pct_change(rev, _day_totals(lake, F.date_sub(d, k))[0]) for k in (7, 30, 365)}}
    kpis = sums.select(*[v.cast("double").alias(k) for k, v in figures.items()]).unpivot([], list(figures), "item", "value")
    money = F.round(dsum("doc_total"), 2).cast("double").alias("value")
    by = lambda item: h.groupBy(item.cast("string").alias("item")).agg(money, F.count(F.lit(1)).alias("docs"))
    products = (el.groupBy(F.col("product_id").alias("item")).agg(
        F.round(dsum("line_total"), 2).cast("double").alias("value"), F.count_distinct("doc_id", "doc_class").alias("docs"),
        F.round(dsum("qty"), 3).cast("double").alias("qty"))
        .join(lake.dim_product.select(F.col("product_id").alias("item"), F.col("product_name").alias("name")), "item", "left"))
    payment = by(F.coalesce("payment_id", F.lit("SIN_COD"))).withColumn("name", payment_label(F.col("item")))
    sellers = top_n(by(F.coalesce("seller_id", F.lit("SIN_ASIGNAR"))), 10, [F.col("value").desc(), F.col("item")])
    parts = {"kpi": kpis, "hour": by(F.hour("doc_ts")), "product": products, "seller": sellers, "payment": payment}
    columns = {"rank": "int", "item": "string", "name": "string", "value": "double", "docs": "bigint", "qty": "double"}
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(section).alias("section"), *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()])
        for section, df in parts.items()])


def day_invoices_nested(lake, day=None) -> DataFrame:
    """Invoices of a day driven by their lines (a line without header takes
    its extract date), with nested items and per-line and per-invoice cost,
    profit and margin; void documents excluded."""
    headers = lake.clean_sales_headers
    d = as_date(day, lake.header_days.agg(F.max("business_date")).scalar())
    lines = silver.latest_sales_lines(lake.raw("invoice_lines"))
    h = headers.select(*silver.DOC_KEY, "business_date", "status", "doc_total", F.lit(True).alias("_h"))
    l = lines.join(h, silver.DOC_KEY, "left").withColumn("line_date", F.coalesce("business_date", "ingest_date"))
    l = l.filter((F.col("line_date") == d) & ~F.coalesce(F.col("status") == "A", F.lit(False)))
    lc = lake.last_purchase_cost.select("product_id", "last_cost")
    l = l.join(lc, "product_id", "left")
    own = F.col("unit_cost").isNotNull() & (F.col("unit_cost") != 0)
    cost = F.when(own, F.col("unit_cost")).otherwise(F.coalesce("last_cost", F.lit(0.0)))
    l = l.withColumn("eff", cost).withColumn("_c", (F.col("eff") * F.col("qty")).cast("decimal(18,4)"))
    item = F.struct(F.col("item").alias("item"), F.col("product_id").alias("product_id"), F.col("qty").alias("qty"),
                    F.col("line_total").alias("line_total"), F.col("eff").alias("unit_cost"),
                    F.round(F.col("line_total").cast("decimal(18,4)") - F.col("_c"), 2).cast("double").alias("profit"))
    g = l.groupBy(*silver.DOC_KEY).agg(
        F.max("_h").alias("_h"), F.max("doc_total").alias("_t"), dsum("line_total").alias("_s"), F.sum("_c").alias("_cost"),
        F.array_sort(F.collect_list(item)).alias("_items"))
    items = F.transform("_items", lambda s: F.struct(s["product_id"].alias("product_id"), s["item"].alias("item"),
                                                      s["qty"].alias("qty"), s["line_total"].alias("line_total"),
                                                      s["unit_cost"].alias("unit_cost"), s["profit"].alias("profit")))
    profit = F.round(F.col("_s") - F.col("_cost"), 2)
    return g.select(*silver.DOC_KEY, F.coalesce("_h", F.lit(False)).alias("has_header"),
                    F.coalesce(F.col("_t"), F.round("_s", 2).cast("double")).alias("invoice_total"),
                    r("_cost").alias("cost"), profit.cast("double").alias("profit"),
                    F.when(F.col("_s") != 0, F.round(profit.cast("double") / F.col("_s").cast("double") * 100, 1)).alias("margin_pct"),
                    items.alias("items"))
