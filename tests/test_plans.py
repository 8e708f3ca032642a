"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from datetime import date

from shelfwise.plans.lake import Lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_lines_are_shuffled_once_by_document(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(Lake(spark, small_dir, date(2026, 6, 30)).clean_sales_lines)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    # The lines side: one exchange (by document), reused by the version
    # aggregate and by the join with the headers.
    line_scans = [i for i, ln in enumerate(lines) if "FileScan parquet" in ln and "unit_price" in ln]
    assert len(line_scans) == 1
    exchanges = [ln for ln in lines if "Exchange hashpartitioning" in ln]
    assert len(exchanges) == 2  # one per side: lines by document, headers by document
    assert all("doc_id" in ln and "doc_class" in ln and "product_id" not in ln for ln in exchanges)
    assert "SortMergeJoin" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(Lake(spark, small_dir, date(2026, 6, 30)).clean_sales_headers)
    schema = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    for unused in ("notes", "subtotal", "vat_total", "customer_name", "branch_id"):
        assert unused not in schema


def test_warehouse_dimension_is_broadcast(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(Lake(spark, small_dir, date(2026, 6, 30)).daily_sales_sku)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_marts_read_the_sales_lines_once(spark, small_dir):
    from shelfwise.plans import products
    lake = Lake(spark, small_dir, date(2026, 6, 30))
    scans = lambda df: sum("FileScan parquet" in ln and "unit_price" in ln for ln in _plan(df).splitlines())
    assert scans(lake.sales_days) == 0  # stored: its lines were read when it was written
    assert scans(lake.demand_features) == scans(products.purchase_plan(lake)) == 0


def test_months_without_movements_are_filled_in_last(spark, small_dir):
    from shelfwise.plans import history
    plan = _plan(history.stock_months(Lake(spark, small_dir, date(2026, 6, 30))))
    after_filling = plan[:plan.index("Generate explode")]
    assert not any(step in after_filling for step in ("Exchange", "Aggregate", "Window", "Join"))
    assert sum("FileScan parquet" in ln for ln in plan.splitlines()) == 1


def test_latest_versions_carry_each_column_once(spark):
    from shelfwise.operators import latest_by
    df = spark.createDataFrame([("a", 1, "x", 2.0), ("a", 2, "y", 1.0), ("a", 2, "z", 0.5)], "k string, day int, name string, v double")
    newest = latest_by(df, ["k"], ["day", "v"])
    assert [tuple(x) for x in newest.collect()] == [("a", 2, "y", 1.0)]
    assert "max(struct(day, day" in _plan(newest).replace("#", "").translate({ord(c): None for c in "0123456789"})


def test_stored_tables_are_not_built_again(spark, small_dir):
    lake = Lake(spark, small_dir, date(2026, 6, 30))
    reads = lambda df, column: sum("FileScan parquet" in ln and column in ln for ln in _plan(df).splitlines())
    assert reads(lake.effective_line_cost, "ingest_date") > 0
    assert lake.product_engine.count() and reads(lake.effective_line_cost, "ingest_date") == 0
    built = lake.having("demand_features", lake.demand_features.limit(0))
    assert built.seasonal_baseline_forecast.count() == 0 and built.sales_days is lake.sales_days
