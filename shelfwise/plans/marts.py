"""Marts (gold): daily sales, stock, ABC/XYZ, cohorts, dormancy, coverage,
demand features and baseline forecasts.

Aggregations run before dimension joins, so the joins see one row per
group instead of one per line. Product-grain windows (features, seasonal
baseline) share a single partitioning by product and one ordering by day
number, so Spark sorts once for all of them; a product's series never holds
more rows than the days of the extract period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.defaults import NO_NAME
from shelfwise.functions import dsum, r, resum
from shelfwise.operators import latest_by, running_total
from shelfwise.plans.joins import join_ns
from shelfwise.plans.silver import default_warehouse_id


def line_revenue(qty="qty", price="unit_price", disc="discount_amt") -> F.Column:
    """Revenue of a sale line: unit price x qty minus its discount."""
    return F.col(price) * F.col(qty) - F.coalesce(F.col(disc), F.lit(0.0))


def zero(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit(0))


def month_of(c) -> F.Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def sales_days(lake) -> DataFrame:
    """Exact sums of the valid lines per (business_date, product, warehouse)."""
    return (lake.valid_lines.groupBy("business_date", "product_id", "warehouse_id")
            .agg(dsum("qty").alias("qty"), dsum(line_revenue()).alias("revenue"), dsum("line_total").alias("line_total")))


def daily_sales_sku(lake) -> DataFrame:
    """Units, revenue and documents per (business_date, product, warehouse)."""
    agg = (lake.valid_lines
           .groupBy("business_date", "product_id", "warehouse_id")
           .agg(r(zero(dsum("qty"))).alias("qty"),
                r(zero(dsum(line_revenue()))).alias("revenue"),
                F.count_distinct("doc_id", "doc_class").alias("docs")))
    names = lake.dim_product.select("product_id", "product_name")
    # Eight warehouses, fixed by the store: always safe to broadcast.
    wh = F.broadcast(lake.dim_warehouse.select("warehouse_id", F.col("warehouse_name").alias("_wname")))
    return (agg.join(names, "product_id", "left").join(wh, "warehouse_id", "left")
            .select("business_date", "product_id", "warehouse_id",
                    F.coalesce("product_name", F.lit(NO_NAME)).alias("product_name"),
                    F.coalesce("_wname", F.lit(NO_NAME)).alias("warehouse_name"),
                    "qty", "revenue", "docs"))


def current_stock_latest(lake) -> DataFrame:
    """Stock per (product, warehouse) as the balance after the latest move."""
    m = lake.clean_stock_moves.select("product_id", "warehouse_id", "business_date", "move_id",
                                      "balance_after", "cost_value")
    last = latest_by(m, ["product_id", "warehouse_id"], ["business_date", "move_id"])
    return last.select("product_id", "warehouse_id", F.col("balance_after").alias("stock"),
                       F.col("cost_value").alias("unit_cost"), F.col("business_date").alias("last_move_date"))


def current_stock_flow(lake) -> DataFrame:
    """Stock per catalogue product: purchased minus validly sold units."""
    bought = lake.valid_purchase_lines.groupBy("product_id").agg(dsum("qty").alias("_p"))
    sold = lake.sales_days.groupBy("product_id").agg(resum("qty").alias("_s"))
    p = (lake.dim_product.select("product_id")
         .join(bought, "product_id", "left").join(sold, "product_id", "left"))
    return p.select("product_id", default_warehouse_id(lake.dim_warehouse).alias("warehouse_id"),
                    zero(F.col("_p")).cast("double").alias("purchased"),
                    zero(F.col("_s")).cast("double").alias("sold"),
                    r(zero(F.col("_p")) - zero(F.col("_s"))).alias("stock"))


def _month_revenue(lake) -> DataFrame:
    """Revenue per (month, product), positive ones only."""
    return (lake.sales_days.groupBy(month_of("business_date").alias("month"), "product_id")
            .agg(F.round(resum("revenue"), 2).alias("rev"))
            .filter(F.col("rev") > 0))


def _classify(mp: DataFrame, a: float, b: float) -> DataFrame:
    ranked = running_total(mp, "rev", [F.col("rev").desc(), F.col("product_id").asc()],
                           partition=["month"], rank_col="rank_rev", cum_col="cum_rev",
                           total_col="month_total")
    cum_pct = F.col("cum_rev").cast("double") / F.col("month_total").cast("double")
    return ranked.select(
        "month", "product_id", F.col("rev").cast("double").alias("revenue"), "rank_rev",
        cum_pct.cast("double").alias("cum_pct"),
        F.when(cum_pct <= a, "A").when(cum_pct <= b, "B").otherwise("C").alias("abc"))


def abc_monthly(lake, a: float = 0.80, b: float = 0.95) -> DataFrame:
    """Monthly Pareto classes of products by revenue (A <= a, B <= b, else C)."""
    return _classify(_month_revenue(lake), a, b)


def latest_abc(lake, a: float = 0.80, b: float = 0.95) -> DataFrame:
    """Classes of the latest month of abc_monthly at or before as_of.

    The latest month with positive revenue is found first, and only that
    month's products are ranked (equal to abc_monthly filtered to it)."""
    if "abc_monthly" in lake.given_tables:
        abc = lake.given_tables["abc_monthly"]
        last = abc.filter(F.col("month") <= lake.as_of_col).agg(F.max("month")).scalar()
        return abc.filter(F.col("month") == last).select("product_id", "abc", "month", "revenue")
    mp = _month_revenue(lake).filter(F.col("month") <= lake.as_of_col)
    last = mp.agg(F.max("month")).scalar()
    return _classify(mp.filter(F.col("month") == last), a, b).select("product_id", "abc", "month", "revenue")


def customer_cohorts(lake) -> DataFrame:
    """Per (customer, month): cohort month, months since cohort, documents,
    revenue, ticket and activity flags.

    Documents are aggregated to (customer, month) before the cohort window, so
    the walk-in customer (~40% of documents) is at most one row per month."""
    cm = (lake.valid_headers.filter(F.col("customer_id").isNotNull())
          .groupBy("customer_id", month_of("business_date").alias("month"))
          .agg(F.count(F.lit(1)).alias("docs"), F.round(dsum("doc_total"), 2).alias("_rev")))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    cm = cm.withColumn("cohort_month", cohort)
    months = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    return cm.select(
        "customer_id", "month", "cohort_month", months.cast("int").alias("months_since_cohort"),
        "docs", F.col("_rev").cast("double").alias("revenue"),
        r(F.col("_rev") / F.col("docs")).alias("avg_ticket"),
        F.lit(True).alias("bought_this_month"),
        (F.col("month") == F.col("cohort_month")).alias("bought_in_cohort_month"),
        (F.col("docs") >= 2).alias("active"))


def dormant_products(lake, days: int = 90) -> DataFrame:
    """(product, warehouse) pairs never sold or unsold for more than ``days``."""
    sold = lake.sales_days.groupBy("product_id", "warehouse_id").agg(F.max("business_date").alias("last_sale"))
    stock = lake.current_stock_latest.select("product_id", "warehouse_id", "stock")
    pairs = join_ns(sold, stock, ["product_id", "warehouse_id"], "full")
    dws = F.greatest(F.lit(0), F.datediff(lake.as_of_col, F.col("last_sale")))
    stock_v = F.coalesce(F.col("stock"), F.lit(0.0))
    return (pairs.select("product_id", "warehouse_id", "last_sale",
                         dws.cast("int").alias("days_without_sale"),
                         F.col("last_sale").isNull().alias("never_sold"), stock_v.alias("stock"))
            .filter(F.col("never_sold") | (F.col("days_without_sale") > days))
            .withColumn("dormant_class", F.when(F.col("stock") > 0, "con_stock").otherwise("sin_stock")))


def _window_days(lake, col: str, days: int) -> F.Column:
    return (F.col(col) >= F.date_sub(lake.as_of_col, days)) & (F.col(col) <= lake.as_of_col)


def coverage_days(lake, window: int = 90) -> DataFrame:
    """Daily velocity over the last ``window`` days and days of stock cover.

    The look-back holds window + 1 dates but the rate divides by window."""
    units = (lake.daily_sales_sku.filter(_window_days(lake, "business_date", window))
             .groupBy("product_id").agg(dsum("qty").alias("_u")))
    stock = lake.current_stock_latest.groupBy("product_id").agg(dsum("stock").alias("_st"))
    j = units.join(stock, "product_id", "full")
    velocity = F.round(zero(F.col("_u")) / window, 4)
    st = zero(F.col("_st"))
    cover = (F.when(velocity > 0, F.round(st / velocity, 1))
             .when(st > 0, F.lit(999.9)).otherwise(F.lit(0.0)))
    return j.select("product_id", zero(F.col("_u")).cast("double").alias("units_90"),
                    velocity.cast("double").alias("velocity"), st.cast("double").alias("stock"),
                    cover.cast("double").alias("days_cover"))


def product_days(lake, window: int) -> DataFrame:
    """daily_sales_sku summed to (product, business_date) over the window."""
    return (lake.daily_sales_sku.filter(_window_days(lake, "business_date", window))
            .groupBy("product_id", "business_date")
            .agg(dsum("qty").alias("qty"), dsum("revenue").alias("revenue")))


def rotation_avg(lake, window: int = 90) -> DataFrame:
    """90-day average daily value and units per product, and sale days."""
    pd_ = product_days(lake, window)
    return pd_.groupBy("product_id").agg(
        r(F.avg("revenue"), 4).alias("avg_daily_revenue"), r(F.avg("qty"), 4).alias("avg_daily_qty"),
        F.count_distinct("business_date").alias("sale_days"))


def abc_xyz(lake, window: int = 90) -> DataFrame:
    """ABC class (latest month) joined with XYZ class (variability of daily
    units over the window) per product."""
    daily = product_days(lake, window).withColumn("q", F.col("qty").cast("double"))
    stats = daily.groupBy("product_id").agg(F.stddev_samp("q").alias("_sd"), F.avg("q").alias("_mean"),
                                            F.count(F.lit(1)).alias("_n"))
    cv = F.when((F.col("_n") >= 2) & (F.col("_mean") != 0), F.round(F.col("_sd") / F.col("_mean"), 4))
    stats = stats.select("product_id", cv.alias("cv"))
    abc = lake.latest_abc.select("product_id", "abc")
    j = stats.join(abc, "product_id", "full")
    xyz = F.when(F.col("cv") < 0.5, "X").when(F.col("cv") < 1, "Y").otherwise("Z")
    abc_c = F.coalesce(F.col("abc"), F.lit("C"))
    return j.select("product_id", "cv", xyz.alias("xyz"), abc_c.alias("abc"),
                    F.concat(abc_c, xyz).alias("bucket"))


def abc_xyz_monthly(lake) -> DataFrame:
    """ABC class of every month joined with an XYZ class by value: how much a
    product's daily revenue varies, as a share of its revenue of the month.

    A product that sold on one day only does not vary and is X."""
    days = (lake.sales_days.groupBy(month_of("business_date").alias("month"), "product_id", "business_date")
            .agg(F.round(resum("revenue"), 2).cast("double").alias("_day")))
    spread = days.groupBy("month", "product_id").agg(F.stddev_samp("_day").alias("_sd"), F.count(F.lit(1)).alias("sale_days"))
    share = F.round(F.coalesce("_sd", F.lit(0.0)) / F.col("revenue"), 4)
    j = lake.abc_monthly.join(spread, ["month", "product_id"]).withColumn("value_spread", share)
    xyz = F.when(F.col("value_spread") < 0.5, "X").when(F.col("value_spread") < 1, "Y").otherwise("Z")
    return j.select("month", "product_id", "revenue", "sale_days", "value_spread", "abc", xyz.alias("xyz"),
                    F.concat("abc", xyz).alias("bucket"))


def _product_series_window():
    """Shared partitioning/order of all product-day windows."""
    return Window.partitionBy("product_id").orderBy(F.unix_date(F.col("business_date")))


def demand_features(lake) -> DataFrame:
    """Product-day features: demand, lags and trailing means over previous
    rows, calendar parts, stock, days without sale and ABC class."""
    # The daily mart if it has been written, else the shared sums.
    days = lake.daily_sales_sku if "daily_sales_sku" in lake.given_tables else lake.sales_days
    # Dealt by product once, for the sums as for the windows over them.
    demand = (days.repartition("product_id").groupBy("product_id", "business_date")
              .agg(F.sum(F.round(zero(F.col("qty")).cast("decimal(28,4)"), 2)).cast("double").alias("demand")))
    w = _product_series_window()
    cols = [F.coalesce(F.lag("demand", k).over(w), F.lit(0.0)).alias(f"lag_{k}") for k in (7, 14, 28)]
    cols += [F.coalesce(F.avg("demand").over(w.rowsBetween(-k, -1)), F.lit(0.0)).alias(f"mean_{k}")
             for k in (7, 14, 28)]
    f = demand.select("product_id", "business_date", "demand", *cols,
                      (F.weekday("business_date") + 1).alias("dow"), F.month("business_date").alias("month"),
                      F.lit(False).alias("holiday"))
    stock = lake.current_stock_flow.select("product_id", "stock")
    last = lake.last_sale_date
    abc = lake.latest_abc.select("product_id", "abc")
    return (f.join(stock, "product_id", "left").join(last, "product_id", "left").join(abc, "product_id", "left")
            .select("product_id", "business_date", "demand", "lag_7", "lag_14", "lag_28",
                    "mean_7", "mean_14", "mean_28", "dow", "month", "holiday",
                    F.coalesce("stock", F.lit(0.0)).alias("stock"),
                    F.datediff(lake.as_of_col, F.col("last_sale")).cast("int").alias("days_without_sale"),
                    F.coalesce("abc", F.lit("C")).alias("abc")))


def seasonal_baseline_forecast(lake) -> DataFrame:
    """Seasonal naive forecast (mean demand 365 +- 7 days earlier), falling
    back to the 28-row trailing mean.

    The +-7 day look-up is a range frame over the day number, not a self
    join, so it costs one pass over each product's sorted series."""
    f = lake.demand_features
    w = _product_series_window().rangeBetween(-372, -358)
    s = f.select("product_id", "business_date", "demand", "mean_28",
                 F.avg("demand").over(w).alias("_seasonal"), F.count("demand").over(w).alias("matches"))
    predicted = F.when(F.col("matches") > 0, F.col("_seasonal")).otherwise(F.col("mean_28"))
    method = (F.when(F.col("matches") > 0, "naive_seasonal")
              .when(predicted.isNotNull(), "moving_average_28d"))
    return s.select("product_id", "business_date", F.col("demand").alias("actual"),
                    predicted.alias("predicted"), "matches", method.alias("method"))


def category_forecast(lake, since: str = "2024-01-01") -> DataFrame:
    """Daily category demand and 7/14/28-row trailing-mean forecasts that
    exclude the current day."""
    pdays = (lake.sales_days.filter(F.col("business_date") >= F.lit(since).cast("date"))
             .groupBy("product_id", "business_date").agg(resum("qty").alias("_q")))
    cats = lake.dim_product.select("product_id", "category_id")
    cd = (pdays.join(cats, "product_id", "left")
          .withColumn("category_id", F.coalesce("category_id", F.lit("SIN_CATEGORIA")))
          .groupBy("category_id", "business_date").agg(F.sum("_q").cast("double").alias("actual")))
    w = Window.partitionBy("category_id").orderBy("business_date")
    means = [F.avg("actual").over(w.rowsBetween(-k, -1)).alias(f"mean_{k}") for k in (7, 14, 28)]
    c = cd.select("category_id", "business_date", "actual", *means)
    pred = F.coalesce("mean_7", "mean_14", "mean_28")
    method = (F.when(F.col("mean_7").isNotNull(), "ma7").when(F.col("mean_14").isNotNull(), "ma14")
              .when(F.col("mean_28").isNotNull(), "ma28"))
    return c.select("category_id", "business_date", "actual", "mean_7", "mean_14", "mean_28",
                    pred.alias("predicted"), method.alias("method"))


def category_value_trend(lake, days: int = 90) -> DataFrame:
    """Daily revenue of each category beside its level, the mean of the day
    and the six sale days before it, for the last days up to ``as_of``.

    The level includes the day itself, so it describes sales and is no
    forecast to be judged by its error (:func:`category_forecast` is).
    Products that the catalogue lacks are left out."""
    pdays = lake.sales_days.groupBy("product_id", "business_date").agg(resum("revenue").alias("_v"))
    cd = (pdays.join(lake.dim_product.select("product_id", "category_id"), "product_id")
          .groupBy("category_id", "business_date").agg(r(F.sum("_v")).alias("revenue")))
    w = Window.partitionBy("category_id").orderBy("business_date").rowsBetween(-6, 0)
    return (cd.select("category_id", "business_date", "revenue", r(F.avg("revenue").over(w)).alias("level"))
            .filter(F.col("business_date").between(F.date_sub(lake.as_of_col, days), lake.as_of_col)))


def stockout_rule_alerts(lake, thresholds=(3, 7, 14)) -> DataFrame:
    """Days until stock-out at last week's demand, with urgency bands."""
    vl = lake.sales_days
    anchor = vl.agg(F.max("business_date")).scalar()
    week = (vl.filter((F.col("business_date") >= F.date_sub(anchor, 7)) & (F.col("business_date") <= anchor))
            .groupBy("product_id").agg(resum("qty").alias("_q7")))
    stock = lake.current_stock_flow.select("product_id", "stock")
    j = week.join(stock, "product_id", "left").withColumn("stock", F.coalesce("stock", F.lit(0.0)))
    hi = thresholds[2]
    # stock <= hi * q7 / 7, compared exactly on the decimal sum.
    j = j.filter((F.col("_q7") > 0) & (F.col("stock").cast("decimal(18,4)") * 7 <= F.col("_q7") * hi))
    demand = F.col("_q7").cast("double") / 7
    days = F.round(F.col("stock").cast("decimal(18,4)") * 7 / F.col("_q7"), 0).cast("int")
    urg = F.when(days <= thresholds[0], "alta").when(days <= thresholds[1], "media").otherwise("baja")
    return j.select("product_id", demand.cast("double").alias("daily_demand"), "stock",
                    days.alias("days_to_stockout"), urg.alias("urgency"))


def last_purchase_cost(lake) -> DataFrame:
    """Latest positive unit cost per product from valid purchase lines."""
    pl = (lake.valid_purchase_lines.filter(F.col("unit_cost") > 0)
          .select("product_id", "business_date", "doc_id", "doc_class", "item", "unit_cost"))
    last = latest_by(pl, ["product_id"], ["business_date", "doc_id", "doc_class", "item"])
    return last.select("product_id", F.col("unit_cost").alias("last_cost"),
                       F.col("business_date").alias("last_cost_date"))


def effective_line_cost(lake) -> DataFrame:
    """Valid sale lines with their effective unit cost: own cost, else the
    last purchase cost, else zero; and the line margin."""
    lc = lake.last_purchase_cost.select("product_id", "last_cost")
    v = lake.valid_lines.join(lc, "product_id", "left")
    own = F.col("unit_cost").isNotNull() & (F.col("unit_cost") != 0)
    eff = F.when(own, F.col("unit_cost")).when(F.col("last_cost").isNotNull(), F.col("last_cost")).otherwise(0.0)
    src = F.when(own, "line").when(F.col("last_cost").isNotNull(), "last_purchase").otherwise("none")
    margin = F.round(F.col("line_total").cast("decimal(18,4)") - (eff * F.col("qty")).cast("decimal(18,4)"), 2)
    return v.select("doc_id", "doc_class", "product_id", "item", "business_date", "qty", "line_total",
                    eff.alias("effective_cost"), src.alias("cost_source"),
                    margin.cast("double").alias("margin"))
