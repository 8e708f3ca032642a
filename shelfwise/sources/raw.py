"""Raw extracts of the store's source system, one parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the source hands over, in the order the nightly job loads them.
RAW_TABLES = (
    "products", "parties", "warehouses",
    "invoice_headers", "invoice_lines", "purchase_docs", "purchase_lines", "stock_moves",
    "expenses", "lots", "lot_requests", "app_actions",
)

# Incremental extracts: every row is one version of a source record read on
# its ingest_date.
VERSIONED_TABLES = ("invoice_headers", "invoice_lines", "purchase_docs", "purchase_lines", "stock_moves")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lazy scan of one raw table; Catalyst prunes its columns and pushes
    filters into the parquet reader."""
    return spark.read.parquet(table_path(base, name))
