"""Runnable jobs: every query as a function of (spark, base folder).

``base`` is the folder with one parquet dataset per raw table. Each job builds
a :class:`~shelfwise.plans.lake.Lake` for ``as_of`` (default: the close of the
extract period) and returns the query's lazy ``DataFrame``; parameters of the
query can be passed as keywords, and parameters that pick one day, month,
product or seller default to values Spark derives from the tables.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import actions, briefing, finance, forecast, history, ledger, lineage, marts, ml, operations, periods, products, purchases, quality, rebuild, sales, search, snapshots
from shelfwise.sources import extract, landing
from shelfwise.streaming import capture
from shelfwise.plans.lake import Lake


def lake_for(spark: SparkSession, base: str, as_of=None) -> Lake:
    """A new table graph for each job, so it sees the extracts as they are now."""
    return Lake(spark, base, as_of)


def _job(fn):
    @wraps(fn)
    def run(spark: SparkSession, base: str, as_of=None, **params) -> DataFrame:
        return fn(lake_for(spark, base, as_of), **params)
    return run


def _table(attr: str, columns: list[str] | None = None, doc: str = ""):
    def run(spark: SparkSession, base: str, as_of=None) -> DataFrame:
        df = getattr(lake_for(spark, base, as_of), attr)
        return df.select(*columns) if columns else df
    run.__name__ = attr
    run.__doc__ = doc
    return run


clean_sales_headers = _table("clean_sales_headers", doc="Current version of every kept sales document.")
clean_sales_lines = _table("clean_sales_lines", doc="Current sales lines of kept documents with their date and status.")
clean_purchase_docs = _table("clean_purchase_docs", doc="Current version of every kept purchase document.")
clean_purchase_lines = _table("clean_purchase_lines", doc="Current purchase lines of kept purchase documents.")
clean_stock_moves = _table("clean_stock_moves", doc="Inventory movements, one row per move id.")
dim_product = _table("dim_product", ["product_id", "product_name", "category_id", "line_id", "unit", "unit_cost",
                                     "last_cost", "price_inc_tax", "supplier_id", "active", "embedding",
                                     "snapshot_date"], doc="Product dimension snapshot.")
dim_party = _table("dim_party", doc="Party dimension with hashed personal names.")
dim_warehouse = _table("dim_warehouse", ["warehouse_id", "warehouse_name", "is_default"],
                       doc="Warehouse dimension with resolved names.")
daily_sales_sku = _table("daily_sales_sku", doc="Daily sales mart per date, product and warehouse.")
current_stock_latest = _table("current_stock_latest", doc="Stock per product and warehouse from the latest move.")
current_stock_flow = _table("current_stock_flow", doc="Stock per product as purchased minus sold units.")
abc_monthly = _table("abc_monthly", doc="Monthly ABC classes by revenue.")
customer_cohorts = _table("customer_cohorts", doc="Customer cohort mart.")
dormant_products = _table("dormant_products", doc="Dormant product-warehouse pairs.")
coverage_days = _table("coverage_days", doc="Daily velocity and days of stock cover.")
abc_xyz = _table("abc_xyz", doc="Joint ABC and XYZ classes.")
demand_features = _table("demand_features", doc="Product-day demand features.")
seasonal_baseline_forecast = _table("seasonal_baseline_forecast", doc="Seasonal baseline demand forecast.")
category_forecast = _table("category_forecast", doc="Category demand trailing-mean forecast.")
stockout_rule_alerts = _table("stockout_rule_alerts", doc="Rule-based stock-out alerts.")
last_purchase_cost = _table("last_purchase_cost", doc="Latest positive purchase cost per product.")
effective_line_cost = _table("effective_line_cost", ["doc_id", "doc_class", "product_id", "item", "effective_cost",
                                                     "cost_source", "margin"],
                             doc="Effective unit cost and margin of every valid sale line.")

rotation_avg = _job(marts.rotation_avg)
abc_xyz_monthly = _job(marts.abc_xyz_monthly)
category_value_trend = _job(marts.category_value_trend)

payment_and_blank_labels = _job(sales.payment_and_blank_labels)
sales_summary = _job(sales.sales_summary)
top_products_30d = _job(sales.top_products_30d)
sales_day = _job(sales.sales_day)
sales_month = _job(sales.sales_month)
top_products_all_time = _job(sales.top_products_all_time)
sales_monthly_series = _job(sales.sales_monthly_series)
month_to_date_compare = _job(sales.month_to_date_compare)
month_daily_curve = _job(sales.month_daily_curve)
run_rate_forecast = _job(sales.run_rate_forecast)
month_movers = _job(sales.month_movers)
cash_closure = _job(sales.cash_closure)
payment_mix_history = _job(sales.payment_mix_history)
hourly_peak = _job(sales.hourly_peak)
weekday_hour_heatmap = _job(sales.weekday_hour_heatmap)
monthly_yoy_history = _job(sales.monthly_yoy_history)
seller_ranking = _job(sales.seller_ranking)
seller_detail = _job(sales.seller_detail)
cohort_matrix = _job(sales.cohort_matrix)
cohort_detail = _job(sales.cohort_detail)
top_customers_report = _job(sales.top_customers_report)
recent_void_sales = _job(sales.recent_void_sales)



def product_metrics(spark, base, as_of=None, window: int = 180):
    """Core product metrics, one row per catalogue product."""
    lake = lake_for(spark, base, as_of)
    pm = lake.product_engine if window == 180 else products.product_metrics(lake, window)
    return pm.select(*products.METRIC_COLUMNS)


product_state_action = _job(products.product_state_action)
inventory_overview = _job(products.inventory_overview)
product_analytics_filter = _job(products.product_analytics_filter)
abc_segmentation = _job(products.abc_segmentation)
abc_class_members = _job(products.abc_class_members)
zombie_products = _job(products.zombie_products)
catalog_health = _job(products.catalog_health)
dormant_list = _job(products.dormant_list)
inventory_actions = _job(products.inventory_actions)
purchase_plan = _job(products.purchase_plan)
recommendations = _job(products.recommendations)
inventory_summary = _job(products.inventory_summary)
inventory_detail_search = _job(products.inventory_detail_search)
product_detail_timeline = _job(products.product_detail_timeline)
product_movements = _job(products.product_movements)
product_period_analysis = _job(products.product_period_analysis)
stock_by_product_warehouse = _job(products.stock_by_product_warehouse)
stockout_alert_list = _job(products.stockout_alert_list)
product_text_search = _job(products.product_text_search)

supplier_concentration = _job(purchases.supplier_concentration)
purchases_monthly_report = _job(purchases.purchases_monthly_report)
purchases_by_supplier = _job(purchases.purchases_by_supplier)
purchases_day_nested = _job(purchases.purchases_day_nested)
supplier_documents = _job(purchases.supplier_documents)
expense_proration = _job(finance.expense_proration)
copy_expenses = _job(finance.copy_expenses)
daily_balance = _job(finance.daily_balance)
lot_ledger_fold = _job(ledger.lot_ledger_fold)
expiry_alerts = _job(ledger.expiry_alerts)
lot_list = _job(ledger.lot_list)
action_log_first_write = _job(actions.action_log_first_write)
action_payload_items = _job(actions.action_payload_items)
action_log_monthly_layout = _job(actions.action_log_monthly_layout)

silver_quality_gate = _job(quality.silver_quality_gate)
gold_quality_gate = _job(quality.gold_quality_gate)
raw_clean_reconciliation = _job(quality.raw_clean_reconciliation)
monthly_reconciliation = _job(quality.monthly_reconciliation)
mart_line_coherence = _job(quality.mart_line_coherence)
last_month_reconciliation = _job(quality.last_month_reconciliation)
column_profile = _job(quality.column_profile)
schema_drift = _job(quality.schema_drift)
freshness_status = _job(quality.freshness_status)
data_status = _job(quality.data_status)
stock_discrepancy_report = _job(quality.stock_discrepancy_report)
seller_coverage = _job(quality.seller_coverage)
chunk_coverage_audit = _job(quality.chunk_coverage_audit)
layer_row_counts = _job(quality.layer_row_counts)
date_validity_check = _job(quality.date_validity_check)
required_schema_check = _job(quality.required_schema_check)
table_catalog = _job(quality.table_catalog)
table_lineage = _job(lineage.table_lineage)

forecast_drift_monitor = _job(forecast.forecast_drift_monitor)
category_drift = _job(forecast.category_drift)
forecast_summary_30d = _job(forecast.forecast_summary_30d)
drift_alert_summary = _job(forecast.drift_alert_summary)
forecast_explain_inputs = _job(forecast.forecast_explain_inputs)
forecast_error_report = _job(forecast.forecast_error_report)
demand_eligibility_profile = _job(forecast.demand_eligibility_profile)
walk_forward_backtest = _job(forecast.walk_forward_backtest)
model_selection = _job(forecast.model_selection)
forecast_lookup = _job(forecast.forecast_lookup)
forecast_sanity = _job(forecast.forecast_sanity)
abc_history_append = _job(forecast.abc_history_append)
alert_history_append = _job(forecast.alert_history_append)
forecast_archive = _job(forecast.forecast_archive)
per_product_seasonal_forecast = _job(forecast.per_product_seasonal_forecast)

nightly_rebuild = _job(rebuild.nightly_rebuild)
export_marts = _job(rebuild.export_marts)
reverse_raw_mapping = _job(rebuild.reverse_raw_mapping)
raw_extract_landing = _job(landing.raw_extract_landing)
manifest_count_check = _job(landing.manifest_count_check)
json_export_load = _job(landing.json_export_load)
mapped_source_extract = _job(extract.mapped_source_extract)
snapshot_histories = _job(snapshots.snapshot_histories)

incremental_sales_capture = _job(capture.incremental_sales_capture)
hourly_sales_stream = _job(capture.hourly_sales_stream)
sales_lines_capture_stream = _job(capture.sales_lines_capture_stream)

stockout_training_set = _job(ml.stockout_training_set)
stockout_classifier = _job(ml.stockout_classifier)
weekly_walk_forward_classifier = _job(ml.weekly_walk_forward_classifier)
stockout_alert_scoring = _job(ml.stockout_alert_scoring)
recursive_demand_forecast = _job(ml.recursive_demand_forecast)

abc_class_migration = _job(history.abc_class_migration)
dormancy_spells = _job(history.dormancy_spells)
stock_month_history = _job(history.stock_month_history)
dormant_history_append = _job(forecast.dormant_history_append)
trading_calendar = _job(periods.trading_calendar)
purchases_daily_series = _job(periods.purchases_daily_series)
month_detail = _job(periods.month_detail)
category_performance = _job(periods.category_performance)
alert_follow_up = _job(operations.alert_follow_up)
usage_cost_rollup = _job(operations.usage_cost_rollup)
run_ledger_summary = _job(operations.run_ledger_summary)

keyword_expansion = _job(search.keyword_expansion)
embedding_refresh = _job(search.embedding_refresh)
hybrid_product_search = _job(search.hybrid_product_search)

daily_briefing_context = _job(briefing.daily_briefing_context)
kpi_tools = _job(briefing.kpi_tools)
executive_tiles = _job(briefing.executive_tiles)
unsupported_numbers = _job(briefing.unsupported_numbers)
day_detail = _job(briefing.day_detail)
day_invoices_nested = _job(briefing.day_invoices_nested)
