"""Cleansed (silver) tables: current version of every source record.

Incremental extracts repeat records: a document can be re-read with a voided
status or a corrected total, and whole rows can be replayed verbatim. Every
cleansed table keeps one row per business key -- the latest extract version --
chosen with a hash aggregate (:func:`~shelfwise.operators.latest_by`), then
applies the status and date filters to that version only.

Sales lines are repartitioned once by document key: the version aggregate
(keyed by document + product + item) and the join to the headers (keyed by
document) both reuse that partitioning, so the largest table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfwise.defaults import MIN_BUSINESS_DATE
from shelfwise.functions import clean_code, clean_text, unit_label, upper_code
from shelfwise.operators import latest_by

DOC_KEY = ["doc_id", "doc_class"]
LINE_KEY = ["doc_id", "doc_class", "product_id", "item"]


def _in_range(d, as_of) -> F.Column:
    return (d >= F.lit(MIN_BUSINESS_DATE)) & (d <= F.lit(as_of))


def _latest_headers(raw: DataFrame, extra: list) -> DataFrame:
    cols = [clean_code("doc_id").alias("doc_id"), clean_code("doc_class").alias("doc_class"),
            F.col("doc_ts")] + extra + [F.col("doc_total"), upper_code("status").alias("status"),
                                        F.col("ingest_date")]
    h = raw.select(*cols).filter(F.col("doc_id").isNotNull())
    return latest_by(h, DOC_KEY, ["ingest_date", "doc_total", "status"])


def latest_sales_headers(raw: DataFrame) -> DataFrame:
    """Latest extract version of every sales document, before any filter."""
    return _latest_headers(raw, [clean_code("customer_id").alias("customer_id"),
                                 clean_code("seller_id").alias("seller_id"),
                                 clean_code("payment_id").alias("payment_id"),
                                 F.col("payment_days")])


def keep_current(latest: DataFrame, as_of) -> DataFrame:
    """Documents whose latest version is valid or void and dated in range."""
    d = F.to_date("doc_ts")
    return (latest.withColumn("business_date", d)
            .filter(F.col("status").isin("A", "B") & _in_range(d, as_of)))


def clean_sales_headers(raw: DataFrame, as_of) -> DataFrame:
    """One row per sales document (doc_id, doc_class): its latest version,
    kept when valid ('B') or void ('A') and dated in [2020-01-01, as_of]."""
    return keep_current(latest_sales_headers(raw), as_of).select(
        "doc_id", "doc_class", "doc_ts", "business_date", "customer_id", "seller_id",
        "payment_id", "payment_days", "doc_total", "status")


def latest_sales_lines(raw: DataFrame) -> DataFrame:
    """Latest version of every sales line, partitioned by document key."""
    lines = (raw.select(clean_code("doc_id").alias("doc_id"), clean_code("doc_class").alias("doc_class"),
                        clean_code("product_id").alias("product_id"), "item", "qty", "unit_price",
                        "discount_amt", "line_total", "unit_cost",
                        clean_code("warehouse_id").alias("warehouse_id"), "ingest_date")
             .filter(F.col("doc_id").isNotNull() & F.col("product_id").isNotNull())
             .repartition(*DOC_KEY))
    return latest_by(lines, LINE_KEY, ["ingest_date", "line_total"])


def clean_sales_lines(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Current sales lines of kept documents, inheriting their date and status;
    orphan lines (no kept header) are dropped."""
    h = headers.select(*DOC_KEY, "business_date", "status")
    return latest_sales_lines(raw).join(h, DOC_KEY).select(
        *LINE_KEY, "business_date", "status", "qty", "unit_price", "discount_amt", "line_total",
        "unit_cost", "warehouse_id")


def latest_purchase_docs(raw: DataFrame) -> DataFrame:
    return _latest_headers(raw, [clean_code("supplier_id").alias("supplier_id"),
                                 clean_code("payment_id").alias("payment_id")])


def clean_purchase_docs(raw: DataFrame, as_of) -> DataFrame:
    """One row per purchase document: latest version, valid or void, in range."""
    return keep_current(latest_purchase_docs(raw), as_of).select(
        "doc_id", "doc_class", "doc_ts", "business_date", "supplier_id", "payment_id",
        "doc_total", "status")


def latest_purchase_lines(raw: DataFrame) -> DataFrame:
    lines = (raw.select(clean_code("doc_id").alias("doc_id"), clean_code("doc_class").alias("doc_class"),
                        clean_code("product_id").alias("product_id"), "item", "qty", "unit_cost",
                        "line_total", "ingest_date")
             .filter(F.col("doc_id").isNotNull() & F.col("product_id").isNotNull())
             .repartition(*DOC_KEY))
    return latest_by(lines, LINE_KEY, ["ingest_date", "line_total"])


def clean_purchase_lines(raw: DataFrame, docs: DataFrame) -> DataFrame:
    """Current purchase lines of kept purchase documents."""
    d = docs.select(*DOC_KEY, "business_date", "status", "supplier_id")
    return latest_purchase_lines(raw).join(d, DOC_KEY).select(
        *LINE_KEY, "business_date", "status", "supplier_id", "qty", "unit_cost", "line_total")


def clean_stock_moves(raw: DataFrame, as_of) -> DataFrame:
    """One row per inventory movement id, rerun duplicates removed."""
    moves = (raw.select("move_id", clean_code("product_id").alias("product_id"),
                        clean_code("warehouse_id").alias("warehouse_id"),
                        F.col("move_date").alias("business_date"), "doc_name", "qty",
                        "balance_after", "cost_value", "ingest_date")
             .filter(F.col("move_id").isNotNull() & F.col("product_id").isNotNull()
                     & _in_range(F.col("business_date"), as_of)))
    return latest_by(moves, ["move_id"], ["ingest_date", "qty"]).select(
        "move_id", "product_id", "warehouse_id", "business_date", "doc_name", "qty",
        "balance_after", "cost_value")


def dim_product(raw: DataFrame, as_of, prev: DataFrame | None = None) -> DataFrame:
    """Catalogue snapshot: trimmed and typed, with unit label; a product
    without a vector keeps the one it had in ``prev``."""
    p = (raw.select(clean_code("product_id").alias("product_id"), F.col("product_id").alias("_raw_id"),
                    clean_text("product_name").alias("product_name"),
                    clean_text("category_id").alias("category_id"), clean_text("line_id").alias("line_id"),
                    unit_label("pack").alias("unit"), "unit_cost", "last_cost", "price_inc_tax",
                    clean_text("supplier_id").alias("supplier_id"),
                    F.coalesce(F.upper(clean_text("active")) == "S", F.lit(False)).alias("active"),
                    "embedding", "created_date")
         .filter(F.col("product_id").isNotNull()))
    p = latest_by(p, ["product_id"], ["price_inc_tax", "_raw_id"]).drop("_raw_id")
    if prev is not None:
        old = prev.select("product_id", F.col("embedding").alias("_prev_vec"))
        p = (p.join(old, "product_id", "left")
             .withColumn("embedding", F.coalesce("embedding", "_prev_vec")).drop("_prev_vec"))
    return p.withColumn("snapshot_date", F.lit(as_of)).select(
        "product_id", "product_name", "category_id", "line_id", "unit", "unit_cost", "last_cost",
        "price_inc_tax", "supplier_id", "active", "embedding", "snapshot_date", "created_date")


def dim_party(raw: DataFrame, as_of) -> DataFrame:
    """Customers, suppliers and sellers; the personal name is replaced by the
    SHA-256 of the trimmed full name."""
    full = clean_text(F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "),
                               F.coalesce("last_name", F.lit(""))))
    p = (raw.select(clean_code("party_id").alias("party_id"),
                    F.upper(clean_text("party_type")).alias("party_type"),
                    F.sha2(full, 256).alias("name_hash"), clean_text("city").alias("city"),
                    "created_date", "last_name")
         .filter(F.col("party_id").isNotNull()))
    return (latest_by(p, ["party_id"], ["created_date", "last_name"])
            .select("party_id", "party_type", "name_hash", "city", "created_date",
                    F.lit(as_of).alias("snapshot_date")))


def dim_warehouse(raw: DataFrame) -> DataFrame:
    """Storage locations with a name for every one; the default warehouse is
    the flagged row updated last."""
    w = raw.select(clean_code("warehouse_id").alias("warehouse_id"),
                   clean_code("warehouse_name").alias("warehouse_name"),
                   F.coalesce("is_default", F.lit(False)).alias("is_default"), "updated_at")
    w = latest_by(w.filter(F.col("warehouse_id").isNotNull()), ["warehouse_id"], ["updated_at"])
    default = (w.filter("is_default").orderBy(F.col("updated_at").desc_nulls_last(), F.col("warehouse_id"))
               .select("warehouse_id").limit(1))
    is_def = F.col("warehouse_id") == default.scalar()
    default_name = w.filter(is_def).select("warehouse_name").scalar()
    name = F.coalesce(F.col("warehouse_name"),
                      F.when(is_def, default_name),
                      F.concat(F.lit("Bodega "), F.col("warehouse_id")))
    return w.select("warehouse_id", name.alias("warehouse_name"),
                    F.col("is_default"), is_def.alias("is_resolved_default"))


def default_warehouse_id(warehouses: DataFrame):
    """Scalar column: id of the resolved default warehouse."""
    return warehouses.filter("is_resolved_default").select("warehouse_id").scalar()


# National holidays by year, as month and day.
HOLIDAYS = {
    2024: "0101 0108 0325 0328 0329 0501 0513 0603 0619 0701 0720 0807 0815 1014 1101 1111 1208 1225",
    2025: "0101 0113 0324 0417 0418 0501 0602 0623 0630 0720 0807 0818 1013 1103 1117 1208 1225",
    2026: "0101 0112 0323 0402 0403 0501 0608 0615 0629 0720 0807 0817 1012 1102 1116 1208 1225",
}


def dim_calendar(spark, start, end) -> DataFrame:
    """Day calendar from ``start`` to ``end`` with calendar parts and holidays."""
    holidays = [f"{year}{day}" for year, days in HOLIDAYS.items() for day in days.split()]
    d = F.col("d")
    return (spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
            .select(d.alias("business_date"), F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                    F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
                    (F.weekday(d) + 1).alias("dow"), F.date_format(d, "MMMM").alias("month_name"),
                    F.date_format(d, "EEEE").alias("day_name"), (F.weekday(d) >= 5).alias("is_weekend"),
                    F.date_format(d, "yyyyMMdd").isin(holidays).alias("is_holiday")))
