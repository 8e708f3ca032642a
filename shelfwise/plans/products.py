"""Product engine: one row per catalogue product with stock, cost, window
sales, velocity, cover, recency and the global Pareto rank; and the
inventory decisions built on it (state, action, plans, lists).

Everything is pre-aggregated to product grain before the joins. The global
Pareto rank uses :func:`~shelfwise.operators.running_total`, so ranking ten
million products does not funnel them through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.functions import contains_ci, dsum, r, resum
from shelfwise.operators import page, running_total, top_n
from shelfwise.plans.marts import month_of, zero
from shelfwise.plans.params import as_date, as_text
from shelfwise.session import stored

METRIC_COLUMNS = ["product_id", "stock", "unit_cost", "price", "inventory_value", "revenue_win", "units_win",
                  "margin_win", "margin_pct", "velocity_month", "days_of_stock", "annual_turnover",
                  "days_since_sale", "days_since_purchase", "rank_rev", "pct_revenue", "abc"]


def _in_last_days(lake, days: int, col: str = "business_date") -> F.Column:
    return (F.col(col) >= F.date_sub(lake.as_of_col, days)) & (F.col(col) <= lake.as_of_col)


def product_metrics(lake, window: int = 180) -> DataFrame:
    """Core product metrics over the last ``window`` days (see module doc).

    Besides the published columns the frame keeps ``cum_share`` (running
    revenue share at the product's rank) for the overview curve."""
    el = lake.effective_line_cost.filter(_in_last_days(lake, window))
    win = el.groupBy("product_id").agg(
        F.round(dsum("line_total"), 2).alias("_rev"), dsum("qty").alias("_units"),
        F.round(F.sum(F.col("margin").cast("decimal(18,4)")), 2).alias("_margin"))
    last_buy = lake.valid_purchase_lines.groupBy("product_id").agg(F.max("business_date").alias("_last_buy"))
    base = (lake.dim_product.select("product_id", "price_inc_tax")
            .join(lake.current_stock_flow.select("product_id", "stock"), "product_id", "left")
            .join(lake.last_purchase_cost.select("product_id", "last_cost"), "product_id", "left")
            .join(win, "product_id", "left")
            .join(lake.last_sale_date, "product_id", "left")
            .join(last_buy, "product_id", "left"))
    base = stored(base, "product-sums")  # read for the ranks and for the metrics
    ranked = running_total(base.filter(F.col("_rev") > 0), "_rev",
                           [F.col("_rev").desc(), F.col("product_id").asc()],
                           rank_col="rank_rev", cum_col="_cum", total_col="_tot")
    ranked = ranked.select("product_id", "rank_rev", "_cum", "_tot")
    m = base.join(ranked, "product_id", "left")
    stock = zero(F.col("stock")).cast("double")
    units = zero(F.col("_units")).cast("double")
    cost = F.coalesce(F.col("last_cost"), F.lit(0.0))
    daily = units / window
    share = F.col("_cum").cast("double") / F.col("_tot").cast("double")
    return m.select(
        "product_id", stock.alias("stock"), cost.alias("unit_cost"),
        F.coalesce("price_inc_tax", F.lit(0.0)).alias("price"),
        r(F.greatest(stock, F.lit(0.0)) * cost).alias("inventory_value"),
        zero(F.col("_rev")).cast("double").alias("revenue_win"), units.alias("units_win"),
        zero(F.col("_margin")).cast("double").alias("margin_win"),
        F.when(F.col("_rev") > 0, F.round(F.col("_margin").cast("double") / F.col("_rev").cast("double") * 100, 1))
        .alias("margin_pct"),
        F.round(units / (window / 30), 2).alias("velocity_month"),
        F.when((stock > 0) & (units > 0), F.round(stock / daily, 0)).alias("days_of_stock"),
        F.when((stock > 0) & (units > 0), F.round(units / (window / 30) * 12 / stock, 2)).alias("annual_turnover"),
        F.datediff(lake.as_of_col, F.col("last_sale")).cast("int").alias("days_since_sale"),
        F.datediff(lake.as_of_col, F.col("_last_buy")).cast("int").alias("days_since_purchase"),
        "rank_rev",
        F.coalesce(F.round(F.col("_rev").cast("double") / F.col("_tot").cast("double") * 100, 3), F.lit(0.0))
        .alias("pct_revenue"),
        F.when(F.col("rank_rev").isNull(), "sin_venta").when(share <= 0.80, "A").when(share <= 0.95, "B")
        .otherwise("C").alias("abc"),
        share.alias("cum_share"))


# Suggested action for each product state.
STATE_ACTIONS = {
    "servicio": "n/a",
    "agotado": "reabastecer",
    "quiebre": "reabastecer",
    "sobrestock": "liquidar",
    "dormido": "liquidar",
    "sin_stock": "revisar",
    "sin_movimiento": "revisar",
    "saludable": "ok",
}


def with_state(lake, pm: DataFrame, window: int = 180) -> DataFrame:
    """Add is_service, state (first matching rule) and action to metrics."""
    ever_bought = lake.valid_purchase_lines.select("product_id").distinct().withColumn("_bought", F.lit(True))
    ever_sold = lake.sales_days.groupBy("product_id").agg(resum("qty").alias("_sold_all"))
    m = pm.join(ever_bought, "product_id", "left").join(ever_sold, "product_id", "left")
    units = F.col("units_win")
    stock = F.col("stock")
    is_service = F.col("_bought").isNull() & (zero(F.col("_sold_all")) > 0)
    d = F.try_divide(stock, units / window)
    state = (F.when(is_service, "servicio")
             .when((stock <= 0) & (units > 0), "agotado")
             .when(stock <= 0, "sin_stock")
             .when((units > 0) & (d <= 21), "quiebre")
             .when(F.col("days_since_sale").isNull() | (F.col("days_since_sale") > 90), "dormido")
             .when((units > 0) & (d > 180), "sobrestock")
             .when(units > 0, "saludable")
             .otherwise("sin_movimiento"))
    actions = F.create_map(*[F.lit(x) for kv in STATE_ACTIONS.items() for x in kv])
    m = m.withColumn("is_service", is_service).withColumn("state", state).drop("_bought", "_sold_all")
    return m.withColumn("action", actions[F.col("state")])


def product_engine(lake, window: int = 180) -> DataFrame:
    """Metrics and state of every product, materialised once.

    The engine is one row per catalogue product and is read by several
    branches of the decision queries (overview figures, curve, lists), so it
    is checkpointed to the cluster's checkpoint folder: every branch reads the
    stored rows instead of recomputing the joins over all sales lines."""
    from shelfwise.session import checkpoint_dir
    checkpoint_dir(lake.spark)
    lake.store("clean_sales_lines", "clean_purchase_lines")
    return with_state(lake, product_metrics(lake, window), window).checkpoint()


def product_state_action(lake) -> DataFrame:
    """Health state of every product (first matching rule) and its action."""
    return lake.product_engine.select("product_id", "is_service", "state", "action")


def inventory_overview(lake) -> DataFrame:
    """KPIs, products covering 50% / 80% of revenue and a 40-point Pareto curve."""
    pm = lake.product_engine
    # Every figure in one aggregation pass, read back as one scalar struct.
    ranked = F.col("rank_rev").isNotNull()
    k = pm.agg(F.struct(
        F.count(F.when(ranked, 1)).alias("n"),
        F.min(F.when(ranked & (F.col("cum_share") >= 0.5), F.col("rank_rev"))).alias("s50"),
        F.min(F.when(ranked & (F.col("cum_share") >= 0.8), F.col("rank_rev"))).alias("s80"),
        F.round(F.sum(F.col("inventory_value").cast("decimal(18,2)")), 2).cast("double").alias("value"),
        F.count(F.when(F.col("state").isin("agotado", "quiebre") & ~F.col("is_service"), 1)).alias("stockouts"),
        F.count(F.when(F.col("state") == "sobrestock", 1)).alias("over"))).scalar()
    n = k["n"]
    step = F.greatest(F.floor(n / 40), F.lit(1))
    pts = pm.filter(ranked & ((F.col("rank_rev") % step == 0) | (F.col("rank_rev") == n)))
    return pts.select("rank_rev", F.round(F.col("cum_share") * 100, 2).alias("cum_pct"),
                      F.round(F.col("rank_rev") / n * 100, 2).alias("sku_pct"),
                      k["s50"].cast("int").alias("skus_50"), k["s80"].cast("int").alias("skus_80"),
                      k["value"].alias("total_value"), k["stockouts"].alias("stockout_count"),
                      k["over"].alias("overstock_count"))


def preset_filter(name: str) -> F.Column:
    """Named decision lists of the product analytics view."""
    presets = {
        "por_agotarse": lambda: F.col("state").isin("agotado", "quiebre") & ~F.col("is_service"),
        "capital_atrapado": lambda: F.col("state") == "sobrestock",
        "dormidos": lambda: F.col("state") == "dormido",
    }
    return presets[name]()


def product_analytics_filter(lake, q: str | None = None, abc: str | None = None, state: str | None = None,
                             preset: str | None = None, sort: str = "revenue_win", direction: str = "desc",
                             page_no: int = 0, page_size: int = 50) -> DataFrame:
    """Filtered, sorted and paged product metrics with named presets."""
    m = lake.product_engine.join(lake.dim_product.select("product_id", "product_name"), "product_id", "left")
    if sort not in m.columns:
        raise ValueError(f"unknown sort column {sort!r}")
    if q:
        m = m.filter(contains_ci("product_id", q.strip()) | contains_ci("product_name", q.strip()))
    if abc:
        m = m.filter(F.col("abc") == abc)
    if state:
        m = m.filter(F.col("state") == state)
    if preset:
        m = m.filter(preset_filter(preset))
    key = F.col(sort).desc_nulls_last() if direction == "desc" else F.col(sort).asc_nulls_last()
    out = page(m, [key, F.col("product_id").asc()], page_no, page_size)
    return out.select("product_id", "product_name", "state", "abc", "stock", "revenue_win", "inventory_value", "total")


def abc_segmentation(lake) -> DataFrame:
    """Products, revenue and share per class in the latest ABC month."""
    la = lake.latest_abc
    g = la.groupBy("abc", "month").agg(F.count(F.lit(1)).alias("skus"),
                                       F.sum(F.col("revenue").cast("decimal(18,2)")).alias("_r"))
    total = F.sum("_r").over(Window.partitionBy("month"))
    return g.select("abc", "month", "skus", F.col("_r").cast("double").alias("revenue"),
                    F.round(F.col("_r").cast("double") / total.cast("double") * 100, 2).alias("share_pct"))


def abc_class_members(lake, abc: str = "A", n: int = 20) -> DataFrame:
    """Top-n members of one class in the latest ABC month with their share of
    the class."""
    la = lake.latest_abc.filter(F.col("abc") == abc)
    names = (lake.daily_sales_sku.select("product_id", "product_name")
             .unionByName(lake.dim_product.select("product_id", "product_name"))
             .groupBy("product_id").agg(F.max("product_name").alias("product_name")))
    total = la.agg(F.sum(F.col("revenue").cast("decimal(18,2)"))).scalar()
    top = top_n(la, n, [F.col("revenue").desc(), F.col("product_id")])
    return top.join(names, "product_id", "left").select(
        "rank", "product_id", "product_name", "revenue",
        F.round(F.col("revenue") / total.cast("double") * 100, 2).alias("class_share_pct"))


def zombie_products(lake) -> DataFrame:
    """Catalogue products never validly sold, with tied-up capital."""
    p = lake.dim_product.select("product_id", "unit_cost", "created_date").join(
        lake.last_sale_date, "product_id", "left_anti")
    p = (p.join(lake.current_stock_flow.select("product_id", "stock"), "product_id", "left")
         .join(lake.last_purchase_cost.select("product_id", "last_cost"), "product_id", "left"))
    cost = (F.when(F.col("unit_cost").isNotNull() & (F.col("unit_cost") != 0), F.col("unit_cost"))
            .otherwise(F.coalesce("last_cost", F.lit(0.0))))
    stock = F.coalesce("stock", F.lit(0.0))
    return p.select("product_id", stock.alias("stock"), cost.alias("cost"),
                    r(F.greatest(stock, F.lit(0.0)) * cost).alias("capital"),
                    F.datediff(lake.as_of_col, F.col("created_date")).cast("int").alias("days_in_catalogue"))


def catalog_health(lake) -> DataFrame:
    """Counts of active, slow, dormant and never-sold catalogue products."""
    p = lake.dim_product.select("product_id").join(lake.last_sale_date, "product_id", "left")
    days = F.datediff(lake.as_of_col, F.col("last_sale"))
    g = p.agg(F.count(F.lit(1)).alias("total"),
              F.count(F.when(days <= 30, 1)).alias("active"),
              F.count(F.when((days >= 31) & (days <= 90), 1)).alias("slow"),
              F.count(F.when(days > 90, 1)).alias("dormant"),
              F.count(F.when(F.col("last_sale").isNull(), 1)).alias("never"))
    return g.withColumn("health_pct", F.when(F.col("total") > 0,
                                             F.round(F.col("active") / F.col("total") * 100, 1)))


def dormant_by_product(lake) -> DataFrame:
    """dormant_products summed to product grain (sold at some time)."""
    d = lake.dormant_products.filter(~F.col("never_sold"))
    g = d.groupBy("product_id").agg(F.sum("stock").alias("stock"), F.max("last_sale").alias("last_sale"))
    return g.withColumn("days_without_sale",
                        F.greatest(F.lit(0), F.datediff(lake.as_of_col, F.col("last_sale"))).cast("int"))


def dormant_list(lake, page_no: int = 0, page_size: int = 50) -> DataFrame:
    """Dormant products that did sell once, with last purchase and sale, paged."""
    last_buy = lake.valid_purchase_lines.groupBy("product_id").agg(F.max("business_date").alias("last_purchase"))
    d = dormant_by_product(lake).join(last_buy, "product_id", "left")
    out = page(d, [F.col("days_without_sale").desc(), F.col("product_id")], page_no, page_size)
    return out.select("product_id", "stock", "last_sale", "days_without_sale", "last_purchase", "total")


def inventory_actions(lake, lead: int = 7, buffer: int = 14, over: int = 180) -> DataFrame:
    """Seven-bucket action per product with suggested purchase quantity."""
    u90 = lake.sales_days.filter(_in_last_days(lake, 90)).groupBy("product_id").agg(resum("qty").alias("_u"))
    p = (lake.dim_product.select("product_id", "product_name", "price_inc_tax")
         .join(lake.current_stock_flow.select("product_id", "stock"), "product_id", "left")
         .join(u90, "product_id", "left")
         .join(lake.last_sale_date, "product_id", "left")
         .join(lake.last_purchase_cost.select("product_id", "last_cost"), "product_id", "left"))
    stock = F.coalesce("stock", F.lit(0.0))
    units = zero(F.col("_u")).cast("double")
    rate = units / 90
    never = F.col("last_sale").isNull()
    suggested = F.when(rate > 0, F.greatest(F.lit(0), F.ceil(F.round(rate * (lead + buffer) - stock, 9)))).otherwise(F.lit(0))
    action = (F.when((stock <= 0) & (units > 0), "comprar_ya")
              .when((stock > 0) & (suggested > 0), "comprar_pronto")
              .when((stock > 0) & (rate > 0) & (F.try_divide(stock, rate) > over), "sobrestock")
              .when((stock > 0) & (units == 0) & ~never, "liquidar")
              .when((stock > 0) & never, "zombie_con_stock")
              .when((stock > 0) & (rate > 0), "ok")
              .otherwise("sin_accion"))
    service = F.coalesce(F.upper(F.col("product_name")).contains("SERVICIO"), F.lit(False))
    action = F.when(service & action.isin("comprar_ya", "comprar_pronto"), "sin_accion").otherwise(action)
    out = p.select("product_id", stock.alias("stock"), units.alias("units_90"), suggested.cast("bigint").alias("suggested"),
                   action.alias("action"), F.round(stock * F.coalesce("last_cost", F.lit(0.0)), 0).alias("capital"),
                   rate.alias("_rate"), F.coalesce("price_inc_tax", F.lit(0.0)).alias("_price"))
    lost = F.when(F.col("action") == "comprar_ya", F.round(F.col("_rate") * 30 * F.col("_price"), 0)).otherwise(F.lit(0.0))
    return out.withColumn("lost_revenue", lost).drop("_rate", "_price")


def purchase_plan(lake, n: int = 100, unit_value: float = 75000.0) -> DataFrame:
    """Products to buy now: 7-day demand above stock or an open stock-out
    alert; top ``n`` by quantity to buy."""
    d7 = lake.sales_days.filter(_in_last_days(lake, 6)).groupBy("product_id").agg(resum("qty").alias("_d7"))
    alerts = lake.stockout_rule_alerts.groupBy("product_id").agg(F.min("urgency").alias("urgency"))
    stock = lake.current_stock_flow.select("product_id", "stock")
    u = stock.join(d7, "product_id", "full").join(alerts, "product_id", "full")
    demand = zero(F.col("_d7")).cast("double")
    st = F.coalesce("stock", F.lit(0.0))
    u = u.filter((demand > st) | F.col("urgency").isNotNull())
    sup = lake.valid_purchase_lines.groupBy("product_id").agg(F.max("supplier_id").alias("supplier_id"))
    dormant = lake.dormant_products.select("product_id").distinct().withColumn("dormant", F.lit(True))
    abc = lake.latest_abc.select("product_id", "abc")
    qty = F.greatest(F.lit(0), F.ceil(F.round(demand - st, 9))).cast("bigint")
    c = (u.select("product_id", demand.alias("demand_7"), st.alias("stock"), qty.alias("qty_to_buy"), "urgency")
         .join(abc, "product_id", "left").join(dormant, "product_id", "left").join(sup, "product_id", "left"))
    top = top_n(c, n, [F.col("qty_to_buy").desc(), F.col("product_id")])
    return top.select("product_id", "demand_7", "stock", "qty_to_buy", F.coalesce("abc", F.lit("C")).alias("abc"),
                      "urgency", F.coalesce("dormant", F.lit(False)).alias("dormant"), "supplier_id",
                      (F.col("qty_to_buy") * unit_value).alias("est_value"))


def recommendations(lake) -> DataFrame:
    """One recommendation per product from the purchase plan ('comprar') and
    stocked dormant products ('liquidar'); the plan wins."""
    plan = purchase_plan(lake)
    buy = plan.select("product_id", F.lit("comprar").alias("kind"),
                      F.when((F.col("urgency") == "alta") | (F.col("abc") == "A"), "alta").otherwise("media")
                      .alias("priority"))
    dz = (dormant_by_product(lake).filter(F.col("stock") > 0)
          .join(lake.last_purchase_cost.select("product_id", "last_cost"), "product_id", "left"))
    sell = dz.select("product_id", F.lit("liquidar").alias("kind"),
                     F.when(F.col("stock") * F.coalesce("last_cost", F.lit(0.0)) > 1_000_000, "media")
                     .otherwise("baja").alias("priority"))
    sell = sell.join(buy.select("product_id"), "product_id", "left_anti")
    return buy.unionByName(sell).withColumn("status", F.lit("pendiente"))


def inventory_summary(lake) -> DataFrame:
    """Positive stock units, products in stock and value at last cost per
    warehouse, with each warehouse's share of value."""
    s = lake.current_stock_latest.join(lake.last_purchase_cost.select("product_id", "last_cost"), "product_id", "left")
    pos = F.greatest(F.coalesce("stock", F.lit(0.0)), F.lit(0.0))
    g = s.groupBy("warehouse_id").agg(
        F.sum(pos.cast("decimal(18,4)")).alias("_u"),
        F.count_distinct(F.when(F.col("stock") > 0, F.col("product_id"))).alias("skus"),
        F.sum((pos * F.coalesce("last_cost", F.lit(0.0))).cast("decimal(18,4)")).alias("_v"))
    total = F.sum("_v").over(Window.partitionBy())
    # Warehouses are a fixed handful: the share window runs on that many rows.
    return g.select("warehouse_id", r("_u").alias("units"), "skus", r("_v").alias("value"),
                    F.coalesce(F.when(total != 0, F.round(F.col("_v").cast("double") / total.cast("double") * 100, 2)),
                               F.lit(0.0)).alias("share_pct"))


def inventory_detail_search(lake, q: str | None = None, sort=(("value", False),), page_no: int = 0,
                            page_size: int = 50) -> DataFrame:
    """Searchable inventory list with multi-column sort and paging."""
    allowed = {"product_id", "product_name", "stock", "cost", "value", "last_sale", "dormant", "abc"}
    st = lake.current_stock_latest.groupBy("product_id").agg(F.sum("stock").alias("stock"))
    dorm = lake.dormant_products.select("product_id").distinct().withColumn("dormant", F.lit(True))
    d = (st.join(lake.dim_product.select("product_id", "product_name", "category_id", "line_id"), "product_id", "left")
         .join(lake.last_purchase_cost.select("product_id", F.col("last_cost").alias("cost")), "product_id", "left")
         .join(lake.last_sale_date, "product_id", "left")
         .join(dorm, "product_id", "left")
         .join(lake.latest_abc.select("product_id", "abc"), "product_id", "left"))
    d = d.select("product_id", "product_name", "category_id", "line_id", "stock", "cost",
                 r(F.greatest(F.col("stock"), F.lit(0.0)) * F.col("cost")).alias("value"), "last_sale",
                 F.coalesce("dormant", F.lit(False)).alias("dormant"), F.coalesce("abc", F.lit("C")).alias("abc"))
    if q:
        t = q.strip()
        d = d.filter(contains_ci("product_id", t) | contains_ci("product_name", t)
                     | contains_ci("category_id", t) | contains_ci("line_id", t))
    order = []
    for col, asc in sort:
        if col not in allowed:
            raise ValueError(f"unknown sort column {col!r}")
        order.append(F.col(col).asc_nulls_last() if asc else F.col(col).desc_nulls_last())
    out = page(d, order + [F.col("product_id").asc()], page_no, page_size)
    return out.select("product_id", "product_name", "stock", "cost", "value", "last_sale", "dormant", "abc", "total")


def top_product_id(lake):
    """Scalar: the product with the most valid line revenue (default subject
    of single-product reports)."""
    return (lake.valid_lines.groupBy("product_id").agg(dsum("line_total").alias("v"))
            .orderBy(F.col("v").desc(), "product_id").select("product_id").limit(1).scalar())


def product_detail_timeline(lake, product_id=None) -> DataFrame:
    """18-month purchased against sold units and value of one product."""
    pid = as_text(product_id, top_product_id(lake))
    last = F.trunc(lake.as_of_col, "month")
    first = F.add_months(last, -17)
    months = lake.spark.range(1).select(F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    rng = (F.col("business_date") >= first) & (F.col("business_date") <= F.last_day(last)) & (F.col("product_id") == pid)
    b = (lake.valid_purchase_lines.filter(rng).groupBy(month_of("business_date").alias("month"))
         .agg(dsum("qty").alias("_bq"), dsum("line_total").alias("_bv")))
    s = (lake.valid_lines.filter(rng).groupBy(month_of("business_date").alias("month"))
         .agg(dsum("qty").alias("_sq"), dsum("line_total").alias("_sv")))
    t = months.join(b, "month", "left").join(s, "month", "left")
    return t.select("month", *[r(zero(F.col(c))).alias(n) for c, n in
                               (("_bq", "bought_qty"), ("_bv", "bought_value"), ("_sq", "sold_qty"), ("_sv", "sold_value"))])


def product_movements(lake, product_id=None, n: int = 50) -> DataFrame:
    """One product's latest sale and purchase documents with totals, last
    cost and last price."""
    pid = as_text(product_id, top_product_id(lake))
    sl = lake.valid_lines.filter(F.col("product_id") == pid)
    pl = lake.valid_purchase_lines.filter(F.col("product_id") == pid)

    def docs(lines, side):
        g = lines.groupBy("doc_id", "doc_class", "business_date").agg(dsum("qty").alias("_q"), dsum("line_total").alias("_a"))
        g = top_n(g, n, [F.col("business_date").desc(), F.col("doc_id").desc(), F.col("doc_class").desc()])
        return g.select(F.lit(side).alias("side"), "doc_id", "doc_class", "business_date",
                        F.col("_q").cast("double").alias("qty"), r("_a").alias("amount"))

    total_sold = sl.agg(F.round(F.coalesce(dsum("qty"), F.lit(0)), 2)).scalar()
    total_bought = pl.agg(F.round(F.coalesce(dsum("qty"), F.lit(0)), 2)).scalar()
    last_cost = lake.last_purchase_cost.filter(F.col("product_id") == pid).select("last_cost").scalar()
    last_price = (sl.orderBy(F.col("business_date").desc(), F.col("doc_id").desc(), F.col("item").desc())
                  .select("unit_price").limit(1).scalar())
    return docs(sl, "venta").unionByName(docs(pl, "compra")).select(
        "*", total_sold.cast("double").alias("total_sold"), total_bought.cast("double").alias("total_bought"),
        last_cost.alias("last_cost"), last_price.alias("last_price"))


def product_period_analysis(lake, d0=None, d1=None) -> DataFrame:
    """Per product over [d0, d1] (default: the 30 days ending as_of): revenue,
    margin, units, purchases, sell/buy ratio and change against the previous
    period of equal length."""
    hi = as_date(d1, lake.as_of_col)
    lo = as_date(d0, F.date_sub(hi, 29))
    length = F.datediff(hi, lo) + 1
    plo, phi = F.date_sub(lo, length), F.date_sub(lo, 1)
    el = lake.effective_line_cost.filter((F.col("business_date") >= plo) & (F.col("business_date") <= hi))
    cur = F.col("business_date") >= lo
    sales = el.groupBy("product_id").agg(
        F.sum(F.when(cur, F.col("line_total").cast("decimal(18,4)"))).alias("_rev"),
        F.sum(F.when(cur, F.col("margin").cast("decimal(18,4)"))).alias("_m"),
        F.sum(F.when(cur, F.col("qty").cast("decimal(18,4)"))).alias("_u"),
        F.count(F.when(cur, 1)).alias("_n"),
        F.sum(F.when(~cur & (F.col("business_date") <= phi), F.col("line_total").cast("decimal(18,4)"))).alias("_prev"))
    buys = (lake.valid_purchase_lines.filter((F.col("business_date") >= lo) & (F.col("business_date") <= hi))
            .groupBy("product_id").agg(dsum("qty").alias("_bu"), dsum("line_total").alias("_bv")))
    u = sales.join(buys, "product_id", "full").filter((F.col("_n") > 0) | F.col("_bu").isNotNull() | F.col("_bv").isNotNull())
    rev = F.round(zero(F.col("_rev")), 2)
    prev = F.round(zero(F.col("_prev")), 2)
    bu = zero(F.col("_bu"))
    t = u.select("product_id", rev.cast("double").alias("revenue"), r(zero(F.col("_m"))).alias("margin"),
                 r(zero(F.col("_u"))).alias("units"), r(bu).alias("bought_units"), r(zero(F.col("_bv"))).alias("bought_value"),
                 F.when(bu != 0, F.round(F.round(zero(F.col("_u")), 2).cast("double") / F.round(bu, 2).cast("double"), 2))
                 .alias("sell_buy_ratio"),
                 prev.cast("double").alias("prev_revenue"),
                 F.when(prev != 0, F.round((rev - prev).cast("double") / prev.cast("double") * 100, 1)).alias("delta_pct"))
    return running_total(t, "revenue", [F.col("revenue").desc(), F.col("product_id").asc()],
                         rank_col="pareto_rank", cum_col="_cum").drop("_cum")


def stock_by_product_warehouse(lake) -> DataFrame:
    """Stock per product and warehouse as the sum of movement quantities."""
    return (lake.clean_stock_moves.groupBy("product_id", "warehouse_id")
            .agg(F.round(dsum("qty"), 3).cast("double").alias("stock"), F.count(F.lit(1)).alias("moves")))


URGENCY_ORDER = {"alta": 1, "media": 2, "baja": 3}


def stockout_alert_list(lake, urgency: str | None = None) -> DataFrame:
    """Stock-out alerts (optionally one urgency) ordered alta, media, baja,
    then by days to stock-out."""
    a = lake.stockout_rule_alerts
    if urgency:
        a = a.filter(F.col("urgency") == urgency)
    rank = F.create_map(*[F.lit(x) for kv in URGENCY_ORDER.items() for x in kv])[F.col("urgency")]
    a = a.withColumn("_u", rank).withColumn("_one", F.lit(1))
    ranked = running_total(a, "_one", [F.col("_u").asc(), F.col("days_to_stockout").asc(), F.col("product_id").asc()],
                           rank_col="position", cum_col="_c")
    return ranked.select("position", "product_id", "urgency", "days_to_stockout", "stock")


def product_text_search(lake, q: str = "", page_no: int = 0, page_size: int = 50) -> DataFrame:
    """Case-insensitive search of products by name or code, paged."""
    p = lake.dim_product.select("product_id", "product_name")
    t = (q or "").strip(" \t\r\n")
    if t:
        p = p.filter(contains_ci("product_id", t) | contains_ci("product_name", t))
    out = page(p, [F.col("product_name").asc_nulls_last(), F.col("product_id")], page_no, page_size)
    return out.select("product_id", "product_name", "total")
