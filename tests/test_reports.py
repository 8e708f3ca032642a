"""Reports whose answers are worked out by hand, on rows the tests build."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans import history, operations, periods
from shelfwise.plans.lake import Lake

AS_OF = date(2026, 6, 30)


def test_month_detail_of_a_small_month(spark, small_dir):
    heads = spark.createDataFrame([
        ("1", "FV", date(2026, 6, 1), "S1", "F01", 100.0, "B"), ("2", "FV", date(2026, 6, 1), "S2", "F01", 50.0, "B"),
        ("3", "FV", date(2026, 6, 9), None, None, 150.0, "B"), ("4", "FV", date(2026, 5, 9), "S1", "F01", 999.0, "B")],
        "doc_id string, doc_class string, business_date date, seller_id string, payment_id string, doc_total double, status string")
    lines = spark.createDataFrame([("1", date(2026, 6, 1), 2.0, 100.0, 30.0), ("3", date(2026, 6, 9), 1.0, 100.0, None)],
                                  "doc_id string, business_date date, qty double, line_total double, effective_cost double")
    lake = Lake(spark, small_dir, AS_OF, tables={"clean_sales_headers": heads, "effective_line_cost": lines})
    r = periods.month_detail(lake).first()
    assert (r.revenue, r.docs, r.margin, r.margin_pct, r.best_day, r.worst_day) == (
        300.0, 3, 140.0, 70.0, date(2026, 6, 1), date(2026, 6, 1))
    assert [tuple(s) for s in r.sellers] == [("SIN_ASIGNAR", 150.0, 1, 50.0), ("S1", 100.0, 1, 33.33), ("S2", 50.0, 1, 16.67)]
    assert [(p.payment_code, p.revenue) for p in r.payments] == [("F01", 150.0), ("SIN_COD", 150.0)]
    empty = periods.month_detail(lake, date(2020, 1, 1)).first()
    assert (empty.revenue, empty.docs, empty.margin_pct, empty.best_day, empty.sellers) == (0.0, 0, None, None, [])


def test_trading_calendar_has_every_day(spark, small_dir):
    rows = {r.business_date: r for r in jobs.trading_calendar(spark, small_dir).collect()}
    assert len(rows) == (date(2027, 6, 30) - date(2020, 1, 1)).days + 1
    new_year, sunday = rows[date(2026, 1, 1)], rows[date(2026, 6, 28)]
    assert new_year.is_holiday and not new_year.is_weekend and new_year.day_name == "Thursday"
    assert sunday.day_of_week == 1 and sunday.is_weekend and not sunday.is_holiday
    assert sum(r.docs for r in rows.values()) == Lake(spark, small_dir).valid_headers.count()


def test_dormant_spells_end_with_the_next_sale(spark, small_dir):
    days = [("A", date(2025, 1, 1)), ("A", date(2025, 4, 2)), ("A", date(2025, 8, 1)), ("B", date(2026, 6, 1))]  # 91 days, then 121
    lines = spark.createDataFrame([(*d, "B") for d in days], "product_id string, business_date date, status string")
    got = history.dormancy_spells(Lake(spark, small_dir, AS_OF, tables={"clean_sales_lines": lines})).orderBy("dormant_from").collect()
    assert [tuple(r) for r in got] == [("A", date(2025, 7, 2), date(2025, 4, 2), date(2025, 8, 1), 30),
                                       ("A", date(2025, 10, 31), date(2025, 8, 1), None, 243)]


def test_latest_action_decides_about_an_alert(spark, small_dir):
    # Made-up actions: a retry, an old one, and a dismissal after an acknowledgement.
    alerts = spark.createDataFrame([("P1", "alta", 2.0), ("P2", "baja", 1.5)], "product_id string, urgency string, daily_demand double")
    prices = spark.createDataFrame([("P1", 10.0)], "product_id string, price_inc_tax double")
    act = lambda i, key, kind, product, day: (i, "t", "u", key, kind, product, None, datetime(2026, *day))
    actions = spark.createDataFrame(
        [act(1, "a", "alert_ack", " P1", (6, 1)), act(2, "a", "alert_ack", " P1", (6, 2)), act(3, "b", "dismiss", "P1", (6, 3)),
         act(4, "c", "alert_ack", "P2", (4, 1)), act(5, "d", "note", "P2", (6, 5))],
        "action_id long, tenant string, user_id string, idempotency_key string, action_type string, product_id string, payload string, created_at timestamp")
    lake = Lake(spark, small_dir, AS_OF, tables={"stockout_rule_alerts": alerts, "dim_product": prices, "app_actions": actions})
    got = {r.product_id: (r.actions, r.follow_up, r.value_at_risk) for r in operations.alert_follow_up(lake).collect()}
    assert got == {"P1": (2, "dismissed", 20.0), "P2": (0, "pending", 0.0)}


def test_ledgers_count_everything_once(spark, small_dir):
    usage, raw = jobs.usage_cost_rollup(spark, small_dir), Lake(spark, small_dir).raw("assistant_usage")
    for models in (usage.where("model is null"), usage.where("model is not null")):
        assert models.agg(F.sum("calls"), F.sum("cost_usd")).first()[:] == raw.agg(F.count("*"), F.sum("cost_usd")).first()[:]
    runs = jobs.run_ledger_summary(spark, small_dir).collect()
    assert len(runs) == Lake(spark, small_dir).raw("pipeline_runs").count()
    assert all([s.step_order for s in r.steps or []] == sorted(s.step_order for s in r.steps or []) for r in runs)


def test_outdated_figures_are_found(spark, small_dir):
    from shelfwise.plans import briefing
    lake = Lake(spark, small_dir, AS_OF)
    context = spark.createDataFrame([(12.5,), (300.0,)], "value double")
    texts = spark.createDataFrame([("a", "sold 12.51 today, 300 in all"), ("b", "up by 77.7 percent")], "text_id string, text string")
    assert [tuple(r)[:2] for r in briefing.unsupported_numbers(lake, texts, context).collect()] == [("b", "77.7")]
    assert briefing.unsupported_numbers(lake).count() > 0


def test_assistant_figures_of_a_small_month(spark, small_dir):
    from shelfwise.plans import briefing
    heads = spark.createDataFrame(
        [("1", "FV", date(2026, 6, 9), "S1", "C1", 100.0, "B"), ("2", "FV", date(2026, 6, 9), "S2", "C1", 50.0, "B"),
         ("3", "FV", date(2026, 6, 2), "S1", None, 30.0, "B"), ("4", "FV", date(2026, 5, 3), "S1", "C2", 90.0, "B"),
         ("5", "FV", date(2026, 5, 20), "S1", "C2", 500.0, "B"), ("6", "FV", date(2026, 6, 9), "S1", "C2", 999.0, "A")],
        "doc_id string, doc_class string, business_date date, seller_id string, customer_id string, doc_total double, status string")
    got = {(r.section, r["item"]): r.value for r in briefing.kpi_tools(Lake(spark, small_dir, AS_OF, tables={"clean_sales_headers": heads})).collect()}
    want = {("day_kpis", "revenue"): 150.0, ("day_kpis", "docs"): 2.0, ("month_kpis", "revenue"): 180.0, ("month_kpis", "docs"): 3.0,
            ("period_comparison", "prev_month_same_days"): 90.0, ("period_comparison", "change_pct"): 100.0,
            ("sellers", "S1"): 130.0, ("sellers", "S2"): 50.0}
    assert {k: got[k] for k in want} == want


def test_day_in_full(spark, small_dir):
    heads = spark.createDataFrame(
        [("1", "FV", datetime(2026, 6, 9, 10, 5), date(2026, 6, 9), "S1", "F01", 100.0, "B"), ("2", "FV", datetime(2026, 6, 9, 10, 50), date(2026, 6, 9), None, None, 50.0, "B"),
         ("3", "FV", datetime(2026, 6, 9, 18, 0), date(2026, 6, 9), "S1", "F01", 30.0, "B"), ("4", "FV", datetime(2026, 6, 2, 9, 0), date(2026, 6, 2), "S1", "F01", 90.0, "B")],
        "doc_id string, doc_class string, doc_ts timestamp_ntz, business_date date, seller_id string, payment_id string, doc_total double, status string")
    lines = spark.createDataFrame([("1", "FV", "P1", date(2026, 6, 9), 2.0, 100.0, 30.0), ("2", "FV", "P1", date(2026, 6, 9), 1.0, 50.0, 30.0),
                                   ("3", "FV", "P2", date(2026, 6, 9), 0.5, 30.0, 20.0)],
                                  "doc_id string, doc_class string, product_id string, business_date date, qty double, line_total double, effective_cost double")
    names = spark.createDataFrame([("P1", "chain")], "product_id string, product_name string")
    lake = Lake(spark, small_dir, AS_OF, tables={"clean_sales_headers": heads, "effective_line_cost": lines, "dim_product": names})
    from shelfwise.plans import briefing
    got = {(r.section, r["item"]): tuple(r)[1:] for r in briefing.day_detail(lake).collect()}
    kpi = {k[1]: v[3] for k, v in got.items() if k[0] == "kpi"}
    assert kpi == {"revenue": 180.0, "docs": 3.0, "avg_ticket": 60.0, "max_ticket": 100.0, "items_per_doc": 1.0, "products": 2.0, "sellers": 1.0,
                   "cost": 100.0, "gross_margin": 80.0, "margin_pct": 44.4, "vs_7d_pct": 100.0, "vs_30d_pct": None, "vs_365d_pct": None}
    assert {k: v for k, v in got.items() if k[0] != "kpi"} == {
        ("hour", "10"): (None, "10", None, 150.0, 2, None), ("hour", "18"): (None, "18", None, 30.0, 1, None),
        ("product", "P1"): (None, "P1", "chain", 150.0, 2, 3.0), ("product", "P2"): (None, "P2", None, 30.0, 1, 0.5),
        ("seller", "S1"): (1, "S1", None, 130.0, 2, None), ("seller", "SIN_ASIGNAR"): (2, "SIN_ASIGNAR", None, 50.0, 1, None),
        ("payment", "F01"): (None, "F01", got["payment", "F01"][2], 130.0, 2, None), ("payment", "SIN_COD"): (None, "SIN_COD", "Sin clasificar", 50.0, 1, None)}


def test_forecast_follows_trend_and_weekdays():
    import numpy as np
    from shelfwise.plans.forecast import trend_and_weekday
    day = np.arange(230)
    demand = (20 + 0.2 * day) * np.array([1, 1, 1, 1, 1.5, 2, 0.5])[day % 7]
    days, spread = trend_and_weekday(demand[:200], 30)
    assert np.abs(days - demand[200:]).sum() / demand[200:].sum() < 0.05 and spread < 10
    flat, _ = trend_and_weekday(np.full(200, 4.0), 7)
    assert np.allclose(flat, 4, atol=0.01)


def test_series_forecaster_takes_any_fitter(spark, small_dir):
    rows = [(p, date.fromordinal(AS_OF.toordinal() - k), 3.0) for p, n in (("LONG", 100), ("SHORT", 20)) for k in range(n)]
    days = spark.createDataFrame(rows, "product_id string, business_date date, demand double")
    lake = Lake(spark, small_dir, AS_OF, tables={
        "demand_features": days, "sales_days": days.select("product_id", "business_date", F.lit(1).cast("decimal(20,4)").alias("line_total"))})
    from shelfwise.plans.forecast import per_product_seasonal_forecast
    def always_five(history, ahead):
        import numpy as np
        return np.full(ahead, 5.0), 0.0
    got = {r.horizon: (r.product_id, r.forecast, r.lower, round(r.holdout_wape, 2), r.method) for r in per_product_seasonal_forecast(lake, fitter=always_five).collect()}
    assert got == {h: ("LONG", 5.0 * h, 5.0 * h, 66.67, "always_five") for h in (7, 14, 30)}
    assert all(abs(r.forecast - 3 * r.horizon) < 0.1 for r in per_product_seasonal_forecast(lake).collect())
