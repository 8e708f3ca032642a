"""Which tables depend on which, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfwise.session import stored

#: Each table of the nightly job and the tables that it is built from.
BUILT_FROM = {
    "clean_sales_headers": ["invoice_headers"],
    "clean_sales_lines": ["invoice_lines", "clean_sales_headers"],
    "clean_purchase_docs": ["purchase_docs"],
    "clean_purchase_lines": ["purchase_lines", "clean_purchase_docs"],
    "clean_stock_moves": ["stock_moves"],
    "dim_product": ["products"],
    "dim_warehouse": ["warehouses"],
    "dim_party": ["parties"],
    "daily_sales_sku": ["clean_sales_lines", "dim_product", "dim_warehouse"],
    "current_stock_latest": ["clean_stock_moves"],
    "current_stock_flow": ["dim_product", "clean_purchase_lines", "clean_sales_lines"],
    "abc_monthly": ["clean_sales_lines"],
    "customer_cohorts": ["clean_sales_headers"],
    "dormant_products": ["clean_sales_lines", "clean_stock_moves", "current_stock_latest"],
    "coverage_days": ["daily_sales_sku", "current_stock_latest"],
    "abc_xyz": ["daily_sales_sku", "abc_monthly"],
    "demand_features": ["daily_sales_sku", "current_stock_flow", "abc_xyz"],
    "seasonal_baseline_forecast": ["demand_features"],
    "category_forecast": ["clean_sales_lines", "dim_product"],
    "stockout_rule_alerts": ["clean_sales_lines", "current_stock_flow"],
}


def reachable(edges: DataFrame) -> DataFrame:
    """Every pair of nodes joined by a path along the edges (columns source,
    target), with the fewest edges of such a path.

    Each pass joins the paths found so far with each other, so it doubles
    their length: long chains take few passes, and circles end by themselves.
    """
    shortest = lambda paths: stored(paths.where("source <> target").groupBy("source", "target").agg(F.min("distance").alias("distance")), "paths")
    paths, state = shortest(edges.select("source", "target", F.lit(1).alias("distance"))), None
    while (now := paths.agg(F.count("*"), F.sum("distance")).first()) != state:
        state = now
        onward = paths.select(F.col("source").alias("target"), F.col("target").alias("end"), F.col("distance").alias("more"))
        paths = shortest(paths.unionByName(paths.join(onward, "target").select("source", F.col("end").alias("target"), (F.col("distance") + F.col("more")).alias("distance"))))
    return paths


def table_lineage(lake, edges: DataFrame | None = None) -> DataFrame:
    """Every table that a change or fault of a source table reaches, how many
    steps away, and how often a rebuild left that source empty or broken.

    ``edges`` has the columns table_name and built_from (default: the tables
    of the nightly job)."""
    if edges is None:
        edges = lake.spark.createDataFrame([(t, s) for t, sources in BUILT_FROM.items() for s in sources], "table_name string, built_from string")
    paths = reachable(edges.select(F.col("built_from").alias("source"), F.col("table_name").alias("target")))
    bad = (lake.raw("pipeline_table_stats").where("status <> 'ok'").groupBy(F.col("table_name").alias("source"))
           .agg(F.count_distinct("run_id").alias("bad_runs"), F.max("captured_at").alias("last_bad")))
    return paths.join(bad, "source", "left").select(
        F.col("source").alias("source_table"), F.col("target").alias("affected_table"), F.col("distance").cast("int").alias("distance"),
        F.coalesce("bad_runs", F.lit(0)).alias("bad_runs"), "last_bad")
