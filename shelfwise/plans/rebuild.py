"""The nightly batch job and table exports.

Cleansed tables are written partitioned by business date with dynamic
partition overwrite (only the dates present in the batch are replaced); the
marts are then built from the *written* tables, so no mart re-runs the
cleansing or another mart; quality gates stop the run before marts (silver) or fail it
after them (gold). Every step replaces what it writes, so a rerun after a stop
leaves the same tables.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.defaults import MIN_BUSINESS_DATE
from shelfwise.plans import quality, silver
from shelfwise.plans.lake import Lake
from shelfwise.plans.search import product_vectors
from shelfwise.sources.raw import VERSIONED_TABLES

SILVER_TABLES = ("clean_sales_headers", "clean_sales_lines", "clean_purchase_docs", "clean_purchase_lines",
                 "clean_stock_moves", "dim_product", "dim_party", "dim_warehouse", "dim_calendar")
GOLD_TABLES = ("daily_sales_sku", "current_stock_latest", "current_stock_flow", "abc_monthly", "customer_cohorts",
               "dormant_products", "coverage_days", "abc_xyz", "demand_features", "seasonal_baseline_forecast",
               "category_forecast", "stockout_rule_alerts")
PARTITIONS = {"clean_sales_headers": "business_date", "clean_sales_lines": "business_date",
              "clean_purchase_docs": "business_date", "clean_purchase_lines": "business_date",
              "clean_stock_moves": "business_date", "daily_sales_sku": "business_date", "abc_monthly": "month"}
SOURCES = (*VERSIONED_TABLES, "products", "parties", "warehouses")
STATS_SCHEMA = "table_name string, layer string, row_count bigint, max_date date, status string"


def table_of(lake: Lake, name: str) -> DataFrame:
    if name == "dim_calendar":
        return silver.dim_calendar(lake.spark, MIN_BUSINESS_DATE, F.date_add(lake.as_of_col, 365))
    return getattr(lake, name)


def write_table(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Write a table; partitioned tables replace only the partitions present."""
    w = df
    if partition:
        # One shuffle by the partition key: a small date becomes one file
        # instead of one per task, and a large date is split over tasks.
        w = df.hint("rebalance", partition)
        (w.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(path))
    else:
        w.write.mode("overwrite").parquet(path)


def read_table(spark, path: str, like: DataFrame) -> DataFrame:
    """Read a written table back with its known schema and column order (no
    schema inference; an empty table reads as empty)."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def _stats(spark, name: str, layer: str, df: DataFrame) -> DataFrame:
    has_date = "business_date" in df.columns
    g = df.agg(F.count(F.lit(1)).alias("row_count"),
               (F.max("business_date") if has_date else F.lit(None).cast("date")).alias("max_date"))
    return g.select(F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count", "max_date",
                    F.when(F.col("row_count") == 0, "empty").otherwise("ok").alias("status"))


def nightly_rebuild(lake: Lake, out: str | None = None, enforce_gold: bool = True) -> DataFrame:
    """Raw extracts -> cleansed tables -> silver gate -> marts -> gold gate,
    written under ``out``; returns one statistics row per written table (also
    appended to ``out/_run_ledger``). A missing raw table stops the job before
    it writes anything."""
    from shelfwise.session import checkpoint_dir, scratch_dir
    spark = lake.spark
    checkpoint_dir(spark)
    out = out or scratch_dir(spark, "nightly")
    written: dict[str, DataFrame] = {}
    for name in SOURCES:
        lake.raw(name)  # fails for a table that is not there
    try:  # vectors that the embedding job filled stay with their products
        before = spark.read.parquet(f"{out}/dim_product").select("product_id", "embedding")
        filled = product_vectors(spark, out).withColumnRenamed("embedding", "filled")
        kept = (before.join(filled, "product_id", "left").select("product_id", F.coalesce("filled", "embedding").alias("embedding"))
                .checkpoint())
        lake = Lake(spark, lake.base, lake.as_of, tables={**lake.given_tables, "prev_dim_product": kept})
    except AnalysisException:
        pass  # the first run into this folder
    built = lake

    def build(name: str) -> None:
        nonlocal built
        df = table_of(built, name)
        write_table(df, f"{out}/{name}", PARTITIONS.get(name))
        written[name] = read_table(spark, f"{out}/{name}", df)
        built = built.having(name, written[name])

    for name in SILVER_TABLES:
        build(name)
    quality.enforce_gate(quality.silver_quality_gate(built), f"{out}/_quality_runs")
    for name in GOLD_TABLES:
        build(name)
    gold = quality.gold_quality_gate(built)
    if enforce_gold:
        quality.enforce_gate(gold, f"{out}/_quality_runs")
    else:
        gold.write.mode("append").parquet(f"{out}/_quality_runs")
    stats = reduce(DataFrame.unionByName, [
        _stats(spark, n, "silver" if n in SILVER_TABLES else "gold", df) for n, df in written.items()])
    run = uuid.uuid4().hex
    stats.withColumn("run_id", F.lit(run)).write.mode("append").parquet(f"{out}/_run_ledger")
    return spark.read.parquet(f"{out}/_run_ledger").filter(F.col("run_id") == run).drop("run_id")


def built_lake(spark, base: str, out: str, as_of=None) -> Lake:
    """A Lake whose cleansed tables and marts are read from a rebuild's
    output folder instead of being recomputed."""
    tables = {}
    probe = Lake(spark, base, as_of)
    for name in SILVER_TABLES + GOLD_TABLES:
        if name == "dim_calendar":
            continue
        tables[name] = read_table(spark, f"{out}/{name}", table_of(probe, name))
    return Lake(spark, base, as_of, tables=tables)


def export_marts(lake: Lake, names=None, out: str | None = None) -> DataFrame:
    """Write each named table to ``out/<name>``; one summary row per name
    with the rows written or the error, a failure not stopping the others."""
    from shelfwise.session import scratch_dir
    spark = lake.spark
    out = out or scratch_dir(spark, "export")
    names = list(names or SILVER_TABLES + GOLD_TABLES)
    summary = []
    for name in names:
        try:
            df = table_of(lake, name)
            df.write.mode("overwrite").parquet(f"{out}/{name}")
            table = read_table(spark, f"{out}/{name}", df)
            summary.append((name, table.count(), None))
            lake = lake.having(name, table)
        except Exception as exc:  # a failing table is reported, not raised
            summary.append((name, None, f"{type(exc).__name__}: {str(exc)[:200]}"))
    return spark.createDataFrame(summary, "table_name string, row_count bigint, error string")


def reverse_raw_mapping(lake: Lake) -> DataFrame:
    """Cleansed sales lines back in raw column names, every value as text."""
    l = lake.clean_sales_lines
    return l.select("doc_id", "doc_class", "product_id", F.col("item").cast("string").alias("item"),
                    quality._plain_number(F.col("qty")).alias("qty"),
                    quality._plain_number(F.col("line_total")).alias("line_total"))
