"""Sales analytics over valid (status 'B') documents and their lines.

Each query aggregates first and only then ranks, joins names or fills
grids, so every window, grid or top-k runs on a handful of rows per month,
day or product, never on raw documents. Anchors such as "the latest sale"
are scalar subqueries of the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.functions import dsum, payment_label, r
from shelfwise.operators import top_n
from shelfwise.plans.marts import month_of
from shelfwise.plans.params import as_date, as_text, month_start


def _anchor(df: DataFrame, col: str = "business_date"):
    return df.agg(F.max(col)).scalar()


def _between(c: str, lo, hi) -> F.Column:
    return (F.col(c) >= lo) & (F.col(c) <= hi)


def _pct(num, den, digits):
    return F.when(den != 0, F.round(num.cast("double") / den.cast("double") * 100, digits))


def payment_and_blank_labels(lake) -> DataFrame:
    """Payment code and label, seller and customer of every valid document,
    blanks turned into explicit buckets."""
    h = lake.valid_headers
    code = F.coalesce(F.col("payment_id"), F.lit("SIN_COD"))
    return h.select("doc_id", "doc_class", code.alias("payment_code"), payment_label(code).alias("payment_label"),
                    F.coalesce("seller_id", F.lit("SIN_ASIGNAR")).alias("seller_bucket"),
                    F.coalesce("customer_id", F.lit("Consumidor final")).alias("customer_bucket"))


def sales_summary(lake) -> DataFrame:
    """Revenue, documents and ticket of the two latest months within 60 days
    of the latest sale, with month-over-month change."""
    h = lake.valid_headers
    anchor = _anchor(h)
    m = (h.filter(_between("business_date", F.date_sub(anchor, 60), anchor))
         .groupBy(month_of("business_date").alias("month"))
         .agg(F.round(dsum("doc_total"), 2).alias("_rev"), F.count(F.lit(1)).alias("docs")))
    # At most three months fall in the 61-day span: the window is tiny.
    w = Window.orderBy(F.col("month").desc())
    m = m.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= 2)
    prev = F.lead("_rev").over(w)
    return m.select("month", F.col("_rev").cast("double").alias("revenue"), "docs",
                    r(F.col("_rev") / F.col("docs")).alias("avg_ticket"),
                    F.when(prev != 0, F.round((F.col("_rev") - prev).cast("double") / prev.cast("double") * 100, 1))
                    .alias("delta_pct"))


def top_products_30d(lake) -> DataFrame:
    """Top 10 products by line revenue over the 30 days before the latest sale."""
    v = lake.valid_lines
    anchor = _anchor(v)
    p = (v.filter(_between("business_date", F.date_sub(anchor, 30), anchor))
         .groupBy("product_id").agg(dsum("qty").alias("_q"), dsum("line_total").alias("_rev")))
    total = p.agg(F.sum("_rev")).scalar()
    top = top_n(p, 10, [F.col("_rev").desc(), F.col("product_id")])
    names = lake.dim_product.select("product_id", "product_name")
    return (top.join(names, "product_id", "left")
            .select("rank", "product_id", F.coalesce("product_name", "product_id").alias("product_name"),
                    F.col("_q").cast("double").alias("qty"), F.col("_rev").cast("double").alias("revenue"),
                    _pct(F.col("_rev"), total, 2).alias("share_pct")))


def sales_day(lake, day=None) -> DataFrame:
    """Per-product sales of one day (default: the latest valid sale date);
    a day without sales gives no rows."""
    d = as_date(day, _anchor(lake.valid_headers))
    h = lake.valid_headers.filter(F.col("business_date") == d)
    tot = h.agg(F.round(dsum("doc_total"), 2).cast("double").alias("r"), F.count(F.lit(1)).alias("n"))
    return (lake.valid_lines.filter(F.col("business_date") == d)
            .groupBy("product_id").agg(r(dsum("qty")).alias("qty"), r(dsum("line_total")).alias("revenue"))
            .select("product_id", "qty", "revenue", tot.select("r").scalar().alias("day_revenue"),
                    tot.select("n").scalar().alias("day_docs")))


def sales_month(lake, month=None, n: int = 10) -> DataFrame:
    """Top-n products of a month (default: as_of's month) with share and unit,
    and the month's totals against the previous month."""
    m0 = month_start(month, lake.as_of_col)
    m1 = F.last_day(m0)
    p0 = F.add_months(m0, -1)
    h = lake.valid_headers
    month_rev = h.filter(_between("business_date", m0, m1)).agg(F.round(dsum("doc_total"), 2)).scalar()
    prev_rev = h.filter(_between("business_date", p0, F.date_sub(m0, 1))).agg(F.round(dsum("doc_total"), 2)).scalar()
    lines = lake.valid_lines.filter(_between("business_date", m0, m1))
    p = lines.groupBy("product_id").agg(dsum("qty").alias("_q"), dsum("line_total").alias("_rev"))
    total = p.agg(F.sum("_rev")).scalar()
    nprod = p.agg(F.count(F.lit(1))).scalar()
    top = top_n(p, n, [F.col("_rev").desc(), F.col("product_id")])
    units = lake.dim_product.select("product_id", "unit")
    mr, pr = F.coalesce(month_rev, F.lit(0)), F.coalesce(prev_rev, F.lit(0))
    return (top.join(units, "product_id", "left")
            .select("rank", "product_id", F.coalesce("unit", F.lit("u")).alias("unit"), r("_q").alias("qty"),
                    r("_rev").alias("revenue"), _pct(F.round(F.col("_rev"), 2), total, 2).alias("share_pct"),
                    mr.cast("double").alias("month_revenue"), pr.cast("double").alias("prev_revenue"),
                    F.when(pr != 0, F.round((mr - pr).cast("double") / pr.cast("double") * 100, 1)).alias("delta_pct"),
                    nprod.alias("distinct_products")))


def top_products_all_time(lake, n: int = 10) -> DataFrame:
    """All-time top-n products by valid line revenue with share."""
    p = lake.valid_lines.groupBy("product_id").agg(dsum("qty").alias("_q"), dsum("line_total").alias("_rev"))
    total = p.agg(F.sum("_rev")).scalar()
    nprod = p.agg(F.count(F.lit(1))).scalar()
    top = top_n(p, n, [F.col("_rev").desc(), F.col("product_id")])
    return top.select("rank", "product_id", F.col("_q").cast("double").alias("qty"), r("_rev").alias("revenue"),
                      _pct(F.round(F.col("_rev"), 2), total, 2).alias("share_pct"), nprod.alias("distinct_products"))


def sales_monthly_series(lake, n: int = 12, year: int | None = None) -> DataFrame:
    """Monthly revenue, documents and ticket of the last n months (<= 24)."""
    n = max(1, min(int(n), 24))
    last = F.trunc(lake.as_of_col, "month")
    first = F.add_months(last, -(n - 1))
    h = lake.valid_headers
    first_sale = h.agg(F.min("business_date")).scalar()
    m = (h.filter((F.col("business_date") >= first) & (F.col("business_date") <= F.last_day(last)))
         .groupBy(month_of("business_date").alias("month"))
         .agg(F.round(dsum("doc_total"), 2).alias("_rev"), F.count(F.lit(1)).alias("docs")))
    if year is not None:
        m = m.filter(F.year("month") == int(year))
    return m.select("month", F.col("_rev").cast("double").alias("revenue"), "docs",
                    r(F.col("_rev") / F.col("docs")).alias("avg_ticket"),
                    first_sale.alias("first_sale_date"))


def daily_revenue(lake) -> DataFrame:
    """Valid documents summed per business date (bounded by the date span)."""
    return (lake.valid_headers.groupBy("business_date")
            .agg(dsum("doc_total").alias("rev"), F.count(F.lit(1)).alias("docs")))


def month_to_date_compare(lake) -> DataFrame:
    """Month-to-date revenue against the same day window of the previous
    month and of the same month one and two years earlier."""
    h = lake.valid_headers
    cutoff = _anchor(h.filter(F.col("business_date") <= lake.as_of_col))
    spark = lake.spark
    periods = spark.createDataFrame([("current", 0), ("prev_month", 1), ("prev_year", 12), ("prev_2_years", 24)],
                                    "period string, back int")
    start = F.add_months(F.trunc(cutoff, "month"), -F.col("back"))
    end = F.date_add(start, F.least(F.dayofmonth(cutoff), F.dayofmonth(F.last_day(start))) - 1)
    periods = periods.select("period", start.alias("window_start"), end.alias("window_end"),
                             F.last_day(start).alias("_last")).filter(cutoff.isNotNull())
    # Four periods x their month's days: an equi-join on the day.
    days = periods.select("period", "window_start", "window_end",
                          F.explode(F.sequence("window_start", "_last")).alias("business_date"))
    j = days.join(daily_revenue(lake), "business_date", "left")
    in_win = F.col("business_date") <= F.col("window_end")
    return (j.groupBy("period", "window_start", "window_end")
            .agg(r(F.coalesce(F.sum(F.when(in_win, F.col("rev"))), F.lit(0))).alias("revenue"),
                 F.coalesce(F.sum(F.when(in_win, F.col("docs"))), F.lit(0)).alias("docs"),
                 r(F.coalesce(F.sum("rev"), F.lit(0))).alias("full_month_revenue")))


def month_daily_curve(lake, month=None) -> DataFrame:
    """Per-day revenue, documents, ticket and running month total of a month
    (default: the month of the latest valid sale)."""
    m0 = month_start(month, _anchor(lake.valid_headers))
    d = daily_revenue(lake).filter(_between("business_date", m0, F.last_day(m0)))
    # One month holds at most 31 daily rows.
    w = Window.orderBy("business_date").rowsBetween(Window.unboundedPreceding, 0)
    rev = F.round(F.col("rev"), 2)
    return d.select("business_date", rev.cast("double").alias("revenue"), "docs",
                    r(rev / F.col("docs")).alias("avg_ticket"), r(F.sum(rev).over(w)).alias("cumulative"))


def run_rate_forecast(lake) -> DataFrame:
    """Run-rate projection of the current and next month from the last 90
    complete days, last year's value and a six-month backtest."""
    dr = daily_revenue(lake)
    big_d = _anchor(dr)
    m = F.trunc(big_d, "month")
    spark = lake.spark
    rows = spark.createDataFrame([("current", 0)] + [("next", 1)] + [("history", -k) for k in range(1, 7)],
                                 "kind string, k int")
    rows = rows.select("kind", F.add_months(m, F.col("k")).alias("month")).filter(big_d.isNotNull())
    # Revenue per month and per 90-day pre-month window, by equi-joins on the day.
    monthly = dr.groupBy(month_of("business_date").alias("month")).agg(F.sum("rev").alias("mrev"),
                                                                       F.count(F.lit(1)).alias("mdays"))
    pre = rows.select("month", F.explode(F.sequence(F.date_sub("month", 90), F.date_sub("month", 1))).alias("business_date"))
    pre = (pre.join(dr, "business_date", "left").groupBy("month")
           .agg(F.sum("rev").alias("pre_rev"), F.count("rev").alias("pre_days")))
    ly = monthly.select(F.add_months("month", 12).alias("month"), F.col("mrev").alias("ly_rev"))
    t = (rows.join(monthly, "month", "left").join(pre, "month", "left").join(ly, "month", "left"))
    days_in = F.dayofmonth(F.last_day("month"))
    cur_rev = F.coalesce(monthly.filter(F.col("month") == m).select("mrev").scalar(), F.lit(0))
    cur_days = F.coalesce(monthly.filter(F.col("month") == m).select("mdays").scalar(), F.lit(0))
    prev_rev = monthly.filter(F.col("month") == F.add_months(m, -1)).select("mrev").scalar()
    win_rev = pre.filter(F.col("month") == m).select("pre_rev").scalar()
    win_days = pre.filter(F.col("month") == m).select("pre_days").scalar()
    rate = (F.when(win_days > 0, win_rev.cast("double") / 90)
            .when(F.coalesce(prev_rev, F.lit(0)) != 0,
                  prev_rev.cast("double") / F.dayofmonth(F.last_day(F.add_months(m, -1))))
            .when(cur_days > 0, cur_rev.cast("double") / cur_days).otherwise(F.lit(0.0)))
    actual = (F.when(F.col("kind") == "current", cur_rev.cast("double"))
              .when(F.col("kind") == "history", F.coalesce(F.col("mrev"), F.lit(0)).cast("double")))
    hist_proj = F.coalesce(F.col("pre_rev"), F.lit(0)).cast("double") / 90 * days_in
    projection = (F.when(F.col("kind") == "current", cur_rev.cast("double") + rate * (days_in - F.dayofmonth(big_d)))
                  .when(F.col("kind") == "next", rate * days_in).otherwise(hist_proj))
    err = F.when((F.col("kind") == "history") & (actual != 0),
                 F.round((actual - F.round(projection, 2)) / actual * 100, 1))
    return t.select("month", "kind", F.round(actual, 2).alias("actual"), F.round(projection, 2).alias("projection"),
                    r(F.coalesce(F.col("ly_rev"), F.lit(0))).alias("last_year"), err.alias("error_pct"))


def month_movers(lake, month=None) -> DataFrame:
    """Three most accelerating and decelerating products of a month (default:
    as_of's month) against the previous month, among products above 50,000."""
    m0 = month_start(month, lake.as_of_col)
    p0 = F.add_months(m0, -1)
    v = lake.valid_lines.filter(_between("business_date", p0, F.last_day(m0)))
    p = v.groupBy("product_id").agg(
        F.round(F.coalesce(F.sum(F.when(F.col("business_date") >= m0, F.col("line_total").cast("decimal(18,4)"))), F.lit(0)), 2).alias("_r"),
        F.round(F.coalesce(F.sum(F.when(F.col("business_date") < m0, F.col("line_total").cast("decimal(18,4)"))), F.lit(0)), 2).alias("_p"))
    p = p.filter((F.col("_r") > 50000) | (F.col("_p") > 50000)).withColumn("_d", F.col("_r") - F.col("_p"))
    up = top_n(p.filter(F.col("_d") > 0), 3, [F.col("_d").desc(), F.col("product_id")]).withColumn("direction", F.lit("up"))
    down = top_n(p.filter(F.col("_d") < 0), 3, [F.col("_d").asc(), F.col("product_id")]).withColumn("direction", F.lit("down"))
    return up.unionByName(down).select("direction", "rank", "product_id", F.col("_r").cast("double").alias("revenue"),
                                       F.col("_p").cast("double").alias("prev_revenue"),
                                       F.col("_d").cast("double").alias("delta"))


def cash_closure(lake, day=None) -> DataFrame:
    """Payment mix of a day (default: latest valid sale date) with share and
    ticket, and the day's five largest documents."""
    d = as_date(day, _anchor(lake.valid_headers))
    h = lake.valid_headers.filter(F.col("business_date") == d)
    lab = payment_and_blank_labels(lake).select("doc_id", "doc_class", "payment_code", "payment_label")
    hd = h.join(lab, ["doc_id", "doc_class"])
    total = h.agg(dsum("doc_total")).scalar()
    largest = (h.orderBy(F.col("doc_total").desc(), F.col("doc_ts"), F.col("doc_id")).limit(5)
               .agg(F.transform(F.array_sort(F.collect_list(F.struct(
                   (-F.col("doc_total")).alias("a"), F.col("doc_ts").alias("b"), F.col("doc_id").alias("c")))),
                   lambda s: s["c"])).scalar())
    g = hd.groupBy("payment_code", "payment_label").agg(F.count(F.lit(1)).alias("docs"), dsum("doc_total").alias("_a"))
    return g.select("payment_code", "payment_label", "docs", r("_a").alias("amount"),
                    _pct(F.col("_a"), total, 1).alias("share_pct"), r(F.round("_a", 2) / F.col("docs")).alias("avg_ticket"),
                    largest.alias("largest_docs"))


def payment_mix_history(lake, n: int = 12) -> DataFrame:
    """Month x payment code grid of revenue, zero-filled, with each code's
    share against six months earlier."""
    last = F.trunc(lake.as_of_col, "month")
    first = F.add_months(last, -(n - 1))
    h = (lake.valid_headers.filter((F.col("business_date") >= first) & (F.col("business_date") <= F.last_day(last)))
         .select(month_of("business_date").alias("month"), F.coalesce("payment_id", F.lit("SIN_COD")).alias("payment_code"),
                 "doc_total"))
    agg = h.groupBy("month", "payment_code").agg(dsum("doc_total").alias("_a"), F.count(F.lit(1)).alias("_n"))
    codes = agg.select("payment_code").distinct()
    grid = codes.select("payment_code", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    g = grid.join(agg, ["month", "payment_code"], "left")
    mt = F.sum("_a").over(Window.partitionBy("month"))
    g = g.select("month", "payment_code", r(F.coalesce("_a", F.lit(0))).alias("amount"),
                 F.coalesce("_n", F.lit(0)).alias("docs"),
                 F.coalesce(_pct(F.coalesce("_a", F.lit(0)), mt, 1), F.lit(0.0)).alias("share_pct"))
    w = Window.partitionBy("payment_code").orderBy("month")
    ago = F.lag("share_pct", 6).over(w)
    return g.select("month", "payment_code", "amount", "docs", "share_pct", ago.alias("share_6m_ago"),
                    F.round(F.col("share_pct") - ago, 1).alias("delta_points"))


def _range_headers(lake, d0, d1):
    lo = as_date(d0, F.date_sub(lake.as_of_col, 89))
    hi = as_date(d1, lake.as_of_col)
    return lake.valid_headers.filter(_between("business_date", lo, hi))


def hourly_peak(lake, d0=None, d1=None) -> DataFrame:
    """24 hourly rows of documents, revenue and ticket over [d0, d1] (default:
    the 90 days ending as_of), with the peak hours marked."""
    h = _range_headers(lake, d0, d1)
    agg = h.groupBy(F.hour("doc_ts").alias("hour")).agg(F.count(F.lit(1)).alias("_n"), dsum("doc_total").alias("_a"))
    hours = lake.spark.range(24).select(F.col("id").cast("int").alias("hour"))
    g = hours.join(agg, "hour", "left").select(
        "hour", F.coalesce("_n", F.lit(0)).alias("docs"), F.round(F.coalesce("_a", F.lit(0)), 2).alias("_rev"))
    best_docs = g.filter(F.col("docs") > 0).orderBy(F.col("docs").desc(), "hour").select("hour").limit(1).scalar()
    best_val = g.filter(F.col("_rev") > 0).orderBy(F.col("_rev").desc(), "hour").select("hour").limit(1).scalar()
    return g.select("hour", "docs", F.col("_rev").cast("double").alias("revenue"),
                    F.coalesce(r(F.try_divide(F.col("_rev"), F.col("docs"))), F.lit(0.0)).alias("avg_ticket"),
                    F.coalesce(F.col("hour") == best_docs, F.lit(False)).alias("peak_docs"),
                    F.coalesce(F.col("hour") == best_val, F.lit(False)).alias("peak_value"))


def weekday_hour_heatmap(lake, d0=None, d1=None) -> DataFrame:
    """7 x 24 grid of documents and revenue by ISO weekday and hour."""
    h = _range_headers(lake, d0, d1)
    agg = (h.groupBy((F.weekday("doc_ts") + 1).alias("dow"), F.hour("doc_ts").alias("hour"))
           .agg(F.count(F.lit(1)).alias("_n"), dsum("doc_total").alias("_a")))
    cells = lake.spark.range(168).select((F.col("id") / 24 + 1).cast("int").alias("dow"),
                                         (F.col("id") % 24).cast("int").alias("hour"))
    g = cells.join(agg, ["dow", "hour"], "left").select(
        "dow", "hour", F.coalesce("_n", F.lit(0)).alias("docs"), r(F.coalesce("_a", F.lit(0))).alias("revenue"))
    best = (g.filter(F.col("docs") > 0).orderBy(F.col("docs").desc(), "dow", "hour")
            .select((F.col("dow") * 100 + F.col("hour")).alias("k")).limit(1).scalar())
    return g.withColumn("is_max", F.coalesce(F.col("dow") * 100 + F.col("hour") == best, F.lit(False)))


def monthly_yoy_history(lake) -> DataFrame:
    """Monthly revenue, raw-cost margin, documents and units with year-over-
    year change and the best and worst complete months."""
    v = lake.valid_lines
    cost = (F.coalesce(F.col("unit_cost"), F.lit(0.0)) * F.col("qty")).cast("decimal(18,4)")
    m = v.groupBy(month_of("business_date").alias("month")).agg(
        F.round(dsum("line_total"), 2).alias("_rev"), F.round(F.sum(cost), 2).alias("_cost"),
        F.count_distinct("doc_id", "doc_class").alias("docs"), r(dsum("qty")).alias("units"))
    ly = m.select(F.add_months("month", 12).alias("month"), F.col("_rev").alias("_ly"))
    t = m.join(ly, "month", "left").withColumn("complete", F.col("month") < F.trunc(lake.as_of_col, "month"))
    comp = t.filter("complete")
    best = comp.orderBy(F.col("_rev").desc(), "month").select("month").limit(1).scalar()
    worst = comp.orderBy(F.col("_rev").asc(), "month").select("month").limit(1).scalar()
    return t.select("month", F.col("_rev").cast("double").alias("revenue"), F.col("_cost").cast("double").alias("cost"),
                    (F.col("_rev") - F.col("_cost")).cast("double").alias("margin"), "docs", "units",
                    _pct(F.col("_rev") - F.col("_ly"), F.col("_ly"), 1).alias("yoy_pct"), "complete",
                    F.coalesce(F.col("month") == best, F.lit(False)).alias("best"),
                    F.coalesce(F.col("month") == worst, F.lit(False)).alias("worst"))


def _period_filter(lake, period: str):
    m0 = F.trunc(lake.as_of_col, "month")
    d = F.col("business_date")
    if period == "month":
        return (d >= m0) & (d <= lake.as_of_col)
    if period == "6m":
        return (d >= F.add_months(m0, -5)) & (d <= F.last_day(m0))
    if period == "all":
        return F.lit(True)
    raise ValueError(f"period must be 'month', '6m' or 'all', not {period!r}")


def seller_ranking(lake, period: str = "month") -> DataFrame:
    """Top ten sellers by revenue in the period ('month', '6m' or 'all')."""
    h = lake.valid_headers.filter(_period_filter(lake, period))
    s = (h.withColumn("seller", F.coalesce("seller_id", F.lit("SIN_ASIGNAR")))
         .groupBy("seller").agg(F.round(dsum("doc_total"), 2).alias("_rev"), F.count(F.lit(1)).alias("docs")))
    top = top_n(s, 10, [F.col("_rev").desc(), F.col("seller")])
    return top.select("rank", "seller", F.col("_rev").cast("double").alias("revenue"), "docs",
                      r(F.col("_rev") / F.col("docs")).alias("avg_ticket"))


def seller_detail(lake, seller_id=None) -> DataFrame:
    """One seller's month to date (default: the month's top seller) against
    the previous month."""
    m0 = F.trunc(lake.as_of_col, "month")
    h = lake.valid_headers
    cur = h.filter(_between("business_date", m0, lake.as_of_col))
    default = (cur.filter(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(dsum("doc_total").alias("a"))
               .orderBy(F.col("a").desc(), "seller_id").select("seller_id").limit(1).scalar())
    sid = as_text(seller_id, default)
    mine = cur.filter(F.col("seller_id") == sid)
    prev = h.filter(_between("business_date", F.add_months(m0, -1), F.date_sub(m0, 1)) & (F.col("seller_id") == sid))
    prods = (lake.valid_lines.join(mine.select("doc_id", "doc_class"), ["doc_id", "doc_class"])
             .agg(F.count_distinct("product_id")).scalar())
    prev_rev = F.coalesce(prev.agg(F.round(dsum("doc_total"), 2)).scalar(), F.lit(0))
    one = mine.agg(F.round(F.coalesce(dsum("doc_total"), F.lit(0)), 2).alias("_rev"), F.count(F.lit(1)).alias("docs"))
    return one.select(sid.alias("seller_id"), F.col("_rev").cast("double").alias("revenue"), "docs",
                      F.coalesce(r(F.try_divide(F.col("_rev"), F.col("docs"))), F.lit(0.0)).alias("avg_ticket"),
                      F.coalesce(prods, F.lit(0)).alias("distinct_products"), prev_rev.cast("double").alias("prev_revenue"),
                      _pct(F.col("_rev") - prev_rev, prev_rev, 1).alias("delta_pct"))


def cohort_matrix(lake) -> DataFrame:
    """Cohort x months-since matrix of active customers, ticket and retention,
    gap-filled within each cohort."""
    c = lake.customer_cohorts
    per = c.groupBy("cohort_month", "months_since_cohort").agg(
        F.count_distinct("customer_id").alias("customers"), F.sum(F.col("revenue").cast("decimal(18,2)")).alias("_r"),
        F.sum("docs").alias("_d"))
    size = c.groupBy("cohort_month").agg(F.count_distinct("customer_id").alias("size"))
    last_m = F.trunc(lake.as_of_col, "month")
    span = ((F.year(last_m) - F.year("cohort_month")) * 12 + F.month(last_m) - F.month("cohort_month"))
    grid = size.select("cohort_month", "size", F.explode(F.sequence(F.lit(0), F.greatest(span, F.lit(0)))).alias("months_since"))
    g = grid.join(per.withColumnRenamed("months_since_cohort", "months_since"), ["cohort_month", "months_since"], "left")
    cust = F.coalesce("customers", F.lit(0))
    return g.select("cohort_month", F.col("months_since").cast("int").alias("months_since"), cust.alias("customers"),
                    r(F.col("_r") / F.col("_d")).alias("avg_ticket"),
                    F.round(cust.cast("double") / F.col("size") * 100, 1).alias("retention_pct"),
                    (F.col("size") < 5).alias("small_sample"))


def cohort_detail(lake) -> DataFrame:
    """Per cohort: customers, revenue per customer, and this month's new and
    returning customers."""
    c = lake.customer_cohorts
    now = F.trunc(lake.as_of_col, "month")
    g = c.groupBy("cohort_month").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.round(F.sum(F.col("revenue").cast("decimal(18,2)")), 2).alias("_r"),
        F.count_distinct(F.when(F.col("month") == now, F.col("customer_id"))).alias("active_now"))
    new = F.when(F.col("cohort_month") == now, F.col("customers")).otherwise(F.lit(0))
    return g.select("cohort_month", "customers", F.col("_r").cast("double").alias("revenue"),
                    r(F.col("_r") / F.col("customers")).alias("ltv"), "active_now", new.alias("new_now"),
                    (F.col("active_now") - new).alias("recurring_now"))


def top_customers_report(lake) -> DataFrame:
    """All-time top five customers by valid revenue with their hashed name."""
    c = (lake.valid_headers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(F.round(dsum("doc_total"), 2).alias("_r"), F.count(F.lit(1)).alias("docs")))
    top = top_n(c, 5, [F.col("_r").desc(), F.col("customer_id")])
    parties = lake.dim_party.select(F.col("party_id").alias("customer_id"), "name_hash")
    return top.join(parties, "customer_id", "left").select(
        "rank", "customer_id", "name_hash", F.col("_r").cast("double").alias("revenue"), "docs")


def recent_void_sales(lake, since=None, limit: int = 50) -> DataFrame:
    """Most recent void documents since a date (default: 30 days before as_of)."""
    s = as_date(since, F.date_sub(lake.as_of_col, 30))
    v = lake.clean_sales_headers.filter((F.col("status") == "A") & (F.col("business_date") >= s))
    top = top_n(v, limit, [F.col("doc_ts").desc(), F.col("doc_id").desc(), F.col("doc_class").desc()], rank_col="position")
    return top.select("position", "doc_id", "doc_class", "doc_ts", "doc_total")
