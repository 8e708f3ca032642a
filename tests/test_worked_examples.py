"""Quality rules, catalogue checks and nested or projected reports, on rows whose answers are worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from rawrows import header, line, raw_table
from shelfwise.plans import briefing, marts, products, purchases, quality, rebuild, sales
from shelfwise.plans.lake import Lake
from shelfwise.sources import extract

AS_OF = date(2026, 6, 30)


def test_each_gold_rule_fires(spark, small_dir):
    frame = spark.createDataFrame
    day = date(2026, 6, 1)
    marts = {
        "daily_sales_sku": frame([(day, "A", "1", -1.0, 5.0), (date(2026, 7, 1), "A", "1", 1.0, 5.0), (day, None, "1", 1.0, 5.0), (day, "B", None, 1.0, 5.0)],
                                 "business_date date, product_id string, warehouse_id string, qty double, revenue double"),
        "current_stock_latest": frame([], "product_id string, warehouse_id string, stock double"),
        "abc_monthly": frame([(day, "A", -1.0, "A"), (date(2026, 7, 1), "A", 1.0, "D"), (day, "B", 1.0, None)], "month date, product_id string, revenue double, abc string"),
        "dormant_products": frame([("A", "1", -3, "con_stock"), ("B", "1", 100, "other")], "product_id string, warehouse_id string, days_without_sale int, dormant_class string"),
        "coverage_days": frame([("A", -0.5), ("B", 0.5)], "product_id string, velocity double")}
    got = {(r.table_name, r.rule): (r.affected_rows, r.severity) for r in quality.gold_quality_gate(Lake(spark, small_dir, AS_OF, tables=marts)).collect()}
    assert got == {
        ("daily_sales_sku", "null_pk"): (1, "CRITICAL"), ("daily_sales_sku", "negative_value"): (1, "WARNING"), ("daily_sales_sku", "future_date"): (1, "WARNING"),
        ("current_stock_latest", "empty_mart"): (0, "WARNING"),
        ("abc_monthly", "negative_value"): (1, "WARNING"), ("abc_monthly", "future_date"): (1, "WARNING"), ("abc_monthly", "invalid_category"): (2, "CRITICAL"),
        ("dormant_products", "invalid_category"): (1, "CRITICAL"), ("dormant_products", "negative_days"): (1, "WARNING"), ("coverage_days", "negative_value"): (1, "WARNING")}


def test_profile_schema_check_and_catalogue(spark, small_dir):
    rows = spark.createDataFrame([("a", 2.5, date(9876, 1, 1), None), ("b", None, date(2026, 1, 1), None), ("b", 10.0, None, None)],
                                 "id string, price double, seen date, note string")
    lake = Lake(spark, small_dir, AS_OF, tables={"products": rows, "lots": rows.limit(0)})
    got = {r.column_name: (r.total, r.nulls, r.distinct_approx, r.min_value, r.max_value, r.bad_dates) for r in quality.column_profile(lake, "products").collect()}
    assert got["id"] == (3, 0, 2, "a", "b", 0) and got["seen"] == (3, 1, 2, "2026-01-01", "9876-01-01", 1) and got["note"] == (3, 3, 0, None, None, 0)
    assert got["price"][:3] == (3, 1, 2) and [float(x) for x in got["price"][3:5]] == [2.5, 10.0]
    check = lambda *pairs: {(r.column_name, r.present, r.verdict) for r in quality.required_schema_check(lake, list(pairs)).collect()}
    assert check(("products", "ID")) == {("ID", True, "PASS")}
    assert check(("products", "id"), ("products", "gone"), ("no_table", "id")) == {("id", True, "FAIL"), ("gone", False, "FAIL"), ("id", False, "FAIL")}
    tables = {r.table_name: r for r in quality.table_catalog(lake).collect()}
    assert (tables["products"].row_count, tables["products"].all_null_columns, tables["products"].warnings) == (3, ["note"], ["future_year"])
    assert (tables["lots"].row_count, tables["lots"].all_null_columns, tables["lots"].warnings) == (0, [], ["empty"])


def test_export_goes_on_after_a_failure(spark, small_dir, tmp_path):
    lake = Lake(spark, str(tmp_path / "nothing"), AS_OF, tables={"warehouses": Lake(spark, small_dir).raw("warehouses")})
    got = {r.table_name: r for r in rebuild.export_marts(lake, ["dim_party", "dim_warehouse"], str(tmp_path / "out")).collect()}
    assert got["dim_party"].row_count is None and "AnalysisException" in got["dim_party"].error
    assert got["dim_warehouse"].row_count == spark.read.parquet(f"{tmp_path}/out/dim_warehouse").count() == 8


def test_invoices_and_purchases_of_a_day(spark, small_dir):
    day = date(2026, 6, 9)
    buy = lambda doc, product, qty, cost, item: {"doc_id": doc, "doc_class": "FC", "product_id": product, "item": item, "qty": qty, "unit_cost": cost,
                                                 "line_total": qty * cost, "ingest_date": day}
    lake = Lake(spark, small_dir, AS_OF, tables={n: raw_table(spark, n, rows) for n, rows in {
        "invoice_headers": [header("1", "2026-06-09 10:00:00", 300), header("2", "2026-06-09 11:00:00", 50, status="A"), header("3", "2026-06-08 10:00:00", 70)],
        "invoice_lines": [line("1", "P1", 1, 2, 100, unit_cost=60.0, ingest=day), line("1", "P2", 2, 1, 100, unit_cost=0.0, ingest=day), line("2", "P1", 1, 1, 50, ingest=day),
                          line("3", "P1", 1, 1, 70, ingest=day), line("9", "P1", 1, 1, 80, unit_cost=60.0, ingest=day)],
        "purchase_docs": [{"doc_id": "C1", "doc_class": "FC", "doc_ts": datetime(2026, 6, 9, 9), "supplier_id": "S", "doc_total": 400.0, "status": "B", "ingest_date": day}],
        "purchase_lines": [buy("C1", "P2", 10.0, 40.0, 1), buy("C2", "P1", 1.0, 55.0, 1)]}.items()})
    sold = {r.doc_id: r for r in briefing.day_invoices_nested(lake, day).collect()}
    assert set(sold) == {"1", "9"}  # void and other days' documents are out, a line without header counts on its extract's day
    one = sold["1"]
    assert (one.has_header, one.invoice_total, one.cost, one.profit, one.margin_pct) == (True, 300.0, 160.0, 140.0, 46.7)
    assert [(i.product_id, i.unit_cost, i.profit) for i in one["items"]] == [("P1", 60.0, 80.0), ("P2", 40.0, 60.0)]
    assert (sold["9"].has_header, sold["9"].invoice_total, sold["9"].profit) == (False, 80.0, 20.0)
    bought = {r.doc_id: r for r in purchases.purchases_day_nested(lake).collect()}
    assert (bought["C1"].has_header, bought["C1"].supplier_id, bought["C1"].doc_total, len(bought["C1"].lines)) == (True, "S", 400.0, 1)
    assert (bought["C2"].has_header, bought["C2"].supplier_id, bought["C2"].doc_total) == (False, None, 55.0)


def test_run_rate_of_a_steady_store(spark, small_dir):
    """100 a day until the 10th of June: every projection is 100 times the month's days."""
    last = date(2026, 6, 10)
    heads = spark.createDataFrame([(str(k), "FV", last - timedelta(days=k), 100.0, "B") for k in range(500)],
                                  "doc_id string, doc_class string, business_date date, doc_total double, status string")
    got = {(r.kind, r.month): r for r in sales.run_rate_forecast(Lake(spark, small_dir, last, tables={"clean_sales_headers": heads})).collect()}
    current, following = got["current", date(2026, 6, 1)], got["next", date(2026, 7, 1)]
    assert (current.projection, current.last_year, following.projection, following.last_year) == (3000.0, 3000.0, 3100.0, 3100.0)
    assert {r.error_pct for (kind, _), r in got.items() if kind == "history"} == {0.0} and len(got) == 8


def test_overview_of_four_products(spark, small_dir):
    rows = [("A", 1, 0.6, 100.0, "sano", False), ("B", 2, 0.85, 50.0, "sobrestock", False), ("C", 3, 1.0, 0.0, "agotado", False), ("D", None, None, 7.5, "quiebre", True)]
    engine = spark.createDataFrame(rows, "product_id string, rank_rev int, cum_share double, inventory_value double, state string, is_service boolean")
    got = products.inventory_overview(Lake(spark, small_dir, AS_OF, tables={"product_engine": engine})).orderBy("rank_rev").collect()
    assert [(r.rank_rev, r.cum_pct, r.sku_pct) for r in got] == [(1, 60.0, 33.33), (2, 85.0, 66.67), (3, 100.0, 100.0)]
    assert {(r.skus_50, r.skus_80, r.total_value, r.stockout_count, r.overstock_count) for r in got} == {(1, 2, 157.5, 1, 1)}


def test_monthly_spread_and_category_level(spark, small_dir):
    """Revenue of A is 10, 30 in June (spread 14.142 of 40) and 5 on one day of May; B sells 100 and takes 90 back."""
    day = lambda m, d: date(2026, m, d)
    sold = spark.createDataFrame([(day(6, 1), "A", "1", 10.0), (day(6, 2), "A", "1", 20.0), (day(6, 2), "A", "2", 10.0), (day(5, 1), "A", "1", 5.0),
                                  (day(6, 1), "B", "1", 100.0), (day(6, 2), "B", "1", -90.0), (day(6, 2), "gone", "1", 7.0)],
                                 "business_date date, product_id string, warehouse_id string, revenue double").selectExpr(
        "business_date", "product_id", "warehouse_id", "cast(revenue as decimal(28,4)) revenue")
    catalogue = spark.createDataFrame([("A", "parts"), ("B", "parts")], "product_id string, category_id string")
    lake = Lake(spark, small_dir, AS_OF, tables={"sales_days": sold, "dim_product": catalogue})
    got = {(r.month.month, r.product_id): (r.sale_days, r.value_spread, r.xyz) for r in marts.abc_xyz_monthly(lake).collect()}
    assert got == {(6, "A"): (2, 0.3536, "X"), (5, "A"): (1, 0.0, "X"), (6, "B"): (2, 13.435, "Z"), (6, "gone"): (1, 0.0, "X")}
    got = {r.business_date: (r.revenue, r.level) for r in marts.category_value_trend(lake).collect()}
    assert got == {day(5, 1): (5.0, 5.0), day(6, 1): (110.0, 57.5), day(6, 2): (-60.0, 18.33)}
    assert {r.business_date for r in marts.category_value_trend(lake, days=29).collect()} == {day(6, 1), day(6, 2)}


def test_dates_missing_or_ahead_fail(spark, small_dir):
    rows = lambda *days: spark.createDataFrame([(d,) for d in days], "business_date date")
    lake = Lake(spark, small_dir, AS_OF, tables={"clean_sales_headers": rows(AS_OF, None, date(2026, 7, 1), date(2026, 8, 1)), "clean_stock_moves": rows(AS_OF),
                                                 "clean_purchase_docs": rows()})
    got = {r.table_name: (r.null_dates, r.future_dates, r.verdict)
           for r in quality.date_validity_check(lake, ["clean_sales_headers", "clean_stock_moves", "clean_purchase_docs"]).collect()}
    assert got == {"clean_sales_headers": (1, 2, "FAIL"), "clean_stock_moves": (0, 0, "PASS"), "clean_purchase_docs": (0, 0, "PASS")}


def test_extract_of_active_documents_only(spark, small_dir, tmp_path):
    docs = spark.createDataFrame([("1", "B", 2.5), ("2", "A", 3.0), ("3", None, 4.0)], "doc_id string, status string, total double")
    plain = spark.createDataFrame([("x",), ("y",)], "id string")
    lake = Lake(spark, small_dir, AS_OF, tables={"docs": docs, "plain": plain})
    mapping = {"docs": ("raw_docs", [("doc_id", "doc_id"), ("total", "total")]), "plain": ("raw_plain", [("id", "id")])}
    got = {r.raw_table: r.row_count for r in extract.mapped_source_extract(lake, mapping, str(tmp_path), only=("status", "B")).collect()}
    assert got == {"raw_docs": 1, "raw_plain": 2}
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/raw_docs").collect()] == [("1", "2.5")]
