"""Data quality gates, reconciliations, profiles and catalogue reports.

Every rule set runs as one aggregation pass per table (all rules as
conditional counts), the results are unpivoted to one row per firing rule,
and a gate raises when a CRITICAL rule fires.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.defaults import MIN_BUSINESS_DATE
from shelfwise.functions import dsum, r
from shelfwise.plans import silver
from shelfwise.plans.marts import line_revenue, month_of
from shelfwise.session import checkpoint_dir
from shelfwise.sources.raw import RAW_TABLES, VERSIONED_TABLES, read_raw

RULE_SCHEMA = "table_name string, rule string, affected_rows bigint, severity string"

# Business keys of the cleansed tables and marts.
TABLE_KEYS = {
    "clean_sales_headers": ["doc_id", "doc_class"],
    "clean_sales_lines": ["doc_id", "doc_class", "product_id", "item"],
    "clean_purchase_docs": ["doc_id", "doc_class"],
    "clean_purchase_lines": ["doc_id", "doc_class", "product_id", "item"],
    "clean_stock_moves": ["move_id"],
    "dim_product": ["product_id"],
    "daily_sales_sku": ["business_date", "product_id", "warehouse_id"],
    "current_stock_latest": ["product_id", "warehouse_id"],
    "abc_monthly": ["month", "product_id"],
    "dormant_products": ["product_id", "warehouse_id"],
    "coverage_days": ["product_id"],
}

# Key parts that marts keep as their own group when null.
NULLABLE_KEY_PARTS = {"warehouse_id"}


class QualityGateError(RuntimeError):
    """A CRITICAL data quality rule fired."""


def _rules_frame(table: str, df: DataFrame, rules: list[tuple[str, F.Column, str]]) -> DataFrame:
    """One pass over ``df`` counting every rule; rows for rules that fire."""
    if not rules:
        return df.sparkSession.createDataFrame([], RULE_SCHEMA)
    counts = df.agg(*[c.alias(f"r{i}") for i, (_, c, _) in enumerate(rules)])
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").cast("bigint").alias("affected_rows"),
                                         F.lit(sev).alias("severity"))
                                for i, (name, _, sev) in enumerate(rules)])).alias("c")
    return (counts.select(cells).select(F.lit(table).alias("table_name"), "c.rule", "c.affected_rows", "c.severity"))


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, 1))


def _null_key(keys) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def _dup_key(keys) -> F.Column:
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))


def raw_filtered_counts(lake) -> dict[str, DataFrame]:
    """Latest-version raw rows passing the cleansing filters, per cleansed
    table, computed independently of the cleansed tables themselves."""
    a = lake.as_of
    hv = silver.keep_current(silver.latest_sales_headers(lake.raw("invoice_headers")), a)
    pv = silver.keep_current(silver.latest_purchase_docs(lake.raw("purchase_docs")), a)
    lines = silver.latest_sales_lines(lake.raw("invoice_lines")).join(hv.select(*silver.DOC_KEY), silver.DOC_KEY, "left_semi")
    plines = silver.latest_purchase_lines(lake.raw("purchase_lines")).join(pv.select(*silver.DOC_KEY), silver.DOC_KEY, "left_semi")
    moves = silver.clean_stock_moves(lake.raw("stock_moves"), a)
    return {"clean_sales_headers": hv, "clean_sales_lines": lines, "clean_purchase_docs": pv,
            "clean_purchase_lines": plines, "clean_stock_moves": moves}


def silver_quality_gate(lake, tolerance: float = 0.01) -> DataFrame:
    """Rule rows over the cleansed tables: null_pk, duplicate_pk (CRITICAL),
    negative_value, future_date (WARNING) and completeness (CRITICAL)."""
    raw = raw_filtered_counts(lake)
    out = []
    for name in ("clean_sales_headers", "clean_sales_lines", "clean_purchase_docs", "clean_purchase_lines",
                 "clean_stock_moves"):
        df = getattr(lake, name)
        keys = TABLE_KEYS[name]
        measure = "doc_total" if name in ("clean_sales_headers", "clean_purchase_docs") else "qty"
        raw_n = raw[name].agg(F.count(F.lit(1))).scalar()
        clean_n = F.count(F.lit(1))
        incomplete = F.when(F.abs(raw_n - clean_n) > F.lit(tolerance) * raw_n, F.abs(raw_n - clean_n)).otherwise(F.lit(0))
        out.append(_rules_frame(name, df, [
            ("null_pk", _count_if(_null_key(keys)), "CRITICAL"),
            ("duplicate_pk", _dup_key(keys), "CRITICAL"),
            ("negative_value", _count_if(F.col(measure) < 0), "WARNING"),
            ("future_date", _count_if(F.col("business_date") > lake.as_of_col), "WARNING"),
            ("completeness", incomplete, "CRITICAL"),
        ]))
    return reduce(DataFrame.unionByName, out).filter(F.col("affected_rows") > 0)


def gold_quality_gate(lake) -> DataFrame:
    """Rule rows over the marts: null keys, negatives, future dates, invalid
    classes, negative days without sale and empty marts."""
    def strict(keys):
        return [k for k in keys if k not in NULLABLE_KEY_PARTS]

    specs = {
        "daily_sales_sku": [("negative_value", _count_if((F.col("qty") < 0) | (F.col("revenue") < 0)), "WARNING"),
                            ("future_date", _count_if(F.col("business_date") > lake.as_of_col), "WARNING")],
        "current_stock_latest": [],
        "abc_monthly": [("negative_value", _count_if(F.col("revenue") < 0), "WARNING"),
                        ("future_date", _count_if(F.col("month") > lake.as_of_col), "WARNING"),
                        ("invalid_category", _count_if(~F.coalesce(F.col("abc").isin("A", "B", "C"), F.lit(False))),
                         "CRITICAL")],
        "dormant_products": [("invalid_category", _count_if(~F.coalesce(F.col("dormant_class").isin("con_stock", "sin_stock"),
                                                                        F.lit(False))), "CRITICAL"),
                             ("negative_days", _count_if(F.col("days_without_sale") < 0), "WARNING")],
        "coverage_days": [("negative_value", _count_if(F.col("velocity") < 0), "WARNING")],
    }
    out = []
    for name, rules in specs.items():
        keys = strict(TABLE_KEYS[name])
        n = F.count(F.lit(1))
        out.append(_rules_frame(name, getattr(lake, name), [
            ("null_pk", _count_if(_null_key(keys)), "CRITICAL"), *rules,
            ("empty_mart", F.when(n == 0, F.lit(-1)).otherwise(F.lit(0)), "WARNING")]))
    res = reduce(DataFrame.unionByName, out).filter(F.col("affected_rows") != 0)
    return res.withColumn("affected_rows", F.greatest(F.col("affected_rows"), F.lit(0)).cast("bigint"))


def enforce_gate(results: DataFrame, run_table: str | None = None) -> DataFrame:
    """Write the rule rows to the quality run table (if given) and raise
    :class:`QualityGateError` when any CRITICAL rule fired. The rules are
    counted once, for the run table and the verdict alike."""
    checkpoint_dir(results.sparkSession)
    results = results.checkpoint()
    if run_table:
        results.write.mode("append").parquet(run_table)
    critical = results.filter(F.col("severity") == "CRITICAL").select("table_name", "rule").limit(20).collect()
    if critical:
        raise QualityGateError("critical quality rules fired: " + ", ".join(f"{r.table_name}.{r.rule}" for r in critical))
    return results


def raw_clean_reconciliation(lake, tolerance_pct: float = 0.5) -> DataFrame:
    """Rows and money of raw (latest version, filtered) against cleansed
    sales headers, with PASS/FAIL."""
    raw = raw_filtered_counts(lake)["clean_sales_headers"].agg(
        F.count(F.lit(1)).alias("raw_rows"), F.round(F.coalesce(dsum("doc_total"), F.lit(0)), 2).alias("_ra"))
    clean = lake.clean_sales_headers.agg(F.count(F.lit(1)).alias("clean_rows"),
                                         F.round(F.coalesce(dsum("doc_total"), F.lit(0)), 2).alias("_ca"))
    rr, ra = raw.select("raw_rows").scalar(), raw.select("_ra").scalar()
    diff = F.when(ra != 0, F.round(F.abs(ra - F.col("_ca")).cast("double") / ra.cast("double") * 100, 4))
    return clean.select(rr.alias("raw_rows"), "clean_rows", (rr - F.col("clean_rows")).alias("row_diff"),
                        ra.cast("double").alias("raw_amount"), F.col("_ca").cast("double").alias("clean_amount"),
                        diff.alias("amount_diff_pct"),
                        F.when((rr == F.col("clean_rows")) & (diff < tolerance_pct), "PASS").otherwise("FAIL").alias("result"))


def monthly_reconciliation(lake) -> DataFrame:
    """Month-by-month raw (every distinct version) against cleansed counts
    and sums."""
    raw = (lake.raw("invoice_headers").filter(F.col("doc_id").isNotNull()).dropDuplicates()
           .groupBy(F.year("doc_ts").alias("year"), F.month("doc_ts").alias("month"))
           .agg(F.count(F.lit(1)).alias("raw_rows"), F.round(dsum("doc_total"), 2).alias("_ra")))
    clean = (lake.clean_sales_headers.groupBy(F.year("business_date").alias("year"), F.month("business_date").alias("month"))
             .agg(F.count(F.lit(1)).alias("clean_rows"), F.round(dsum("doc_total"), 2).alias("_ca")))
    j = raw.join(clean, ["year", "month"], "full")
    return j.select("year", "month", F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
                    F.coalesce("_ra", F.lit(0)).cast("double").alias("raw_amount"),
                    F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
                    F.coalesce("_ca", F.lit(0)).cast("double").alias("clean_amount"))


def mart_line_coherence(lake, tolerance_pct: float = 0.5) -> DataFrame:
    """Daily mart revenue against valid line revenue over the month of the
    latest mart date."""
    mart = lake.daily_sales_sku
    last = mart.agg(F.max("business_date")).scalar()
    p0, p1 = F.trunc(last, "month"), F.last_day(last)
    inp = lambda df: df.filter((F.col("business_date") >= p0) & (F.col("business_date") <= p1))
    m = inp(mart).agg(F.round(F.coalesce(dsum("revenue"), F.lit(0)), 2)).scalar()
    l = inp(lake.valid_lines).agg(F.round(F.coalesce(dsum(line_revenue()), F.lit(0)), 2)).scalar()
    diff = F.when(l != 0, F.round(F.abs(m - l).cast("double") / l.cast("double") * 100, 4))
    return lake.spark.range(1).select(p0.alias("period_start"), p1.alias("period_end"), m.cast("double").alias("mart_revenue"),
                                      l.cast("double").alias("line_revenue"), diff.alias("diff_pct"),
                                      F.when(diff < tolerance_pct, "PASS").otherwise("FAIL").alias("result"))


def last_month_reconciliation(lake, tolerance_pct: float = 0.5) -> DataFrame:
    """Raw (latest versions, status A/B) against cleansed sales in the month
    of the latest sale."""
    clean = lake.clean_sales_headers
    last = clean.agg(F.max("business_date")).scalar()
    p0, p1 = F.trunc(last, "month"), F.last_day(last)
    latest = silver.latest_sales_headers(lake.raw("invoice_headers"))
    d = F.to_date("doc_ts")
    raw = (latest.filter(F.col("status").isin("A", "B") & (d >= p0) & (d <= p1))
           .agg(F.round(F.coalesce(dsum("doc_total"), F.lit(0)), 2)).scalar())
    cl = (clean.filter((F.col("business_date") >= p0) & (F.col("business_date") <= p1))
          .agg(F.round(F.coalesce(dsum("doc_total"), F.lit(0)), 2)).scalar())
    diff = F.when(raw != 0, F.round(F.abs(raw - cl).cast("double") / raw.cast("double") * 100, 4))
    return lake.spark.range(1).select(p0.alias("period_start"), p1.alias("period_end"), raw.cast("double").alias("raw_amount"),
                                      cl.cast("double").alias("clean_amount"), diff.alias("diff_pct"),
                                      F.when(diff < tolerance_pct, "PASS").otherwise("FAIL").alias("result"))


def _plain_number(c: F.Column) -> F.Column:
    """Plain decimal text of a number (no exponent, no trailing zeros)."""
    s = c.cast("decimal(38,9)").cast("string")
    s = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(s, r"\.$", "")


def column_profile(lake, table: str = "invoice_headers") -> DataFrame:
    """Per column of a raw table: rows, nulls, approximate distinct values,
    min and max as text, and impossible dates; one pass over the table."""
    df = lake.raw(table)
    aggs, cells = [], []
    for i, (name, typ) in enumerate(df.dtypes):
        c = F.col(f"`{name}`")
        aggs += [F.count(F.when(c.isNull(), 1)).alias(f"n{i}"), F.approx_count_distinct(c, 0.01).alias(f"d{i}")]
        complex_ = typ.startswith(("array", "map", "struct"))
        if not complex_:
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        is_date = typ in ("date",) or typ.startswith("timestamp")
        aggs.append(F.count(F.when((F.year(c) > 2100) | (F.year(c) < 1990), 1)).alias(f"b{i}") if is_date
                    else F.lit(0).alias(f"b{i}"))
        if complex_:
            lo = hi = F.lit(None).cast("string")
        elif typ in ("double", "float") or typ.startswith("decimal"):
            lo, hi = _plain_number(F.col(f"lo{i}")), _plain_number(F.col(f"hi{i}"))
        else:
            lo, hi = F.col(f"lo{i}").cast("string"), F.col(f"hi{i}").cast("string")
        cells.append(F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                              F.col(f"d{i}").alias("distinct_approx"), lo.alias("min_value"), hi.alias("max_value"),
                              F.col(f"b{i}").cast("bigint").alias("bad_dates")))
    prof = df.agg(F.count(F.lit(1)).alias("total"), *aggs)
    return prof.select("total", F.explode(F.array(*cells)).alias("c")).select(
        "c.column_name", "total", "c.nulls", "c.distinct_approx", "c.min_value", "c.max_value", "c.bad_dates")


def extract_schema(lake, table: str, ingest_date) -> DataFrame:
    """(column_name, type, nullable) of one extract of a raw table, with
    nullability observed in that extract's rows."""
    df = lake.raw(table)
    part = df.filter(F.col("ingest_date") == ingest_date)
    cols = [(n, t) for n, t in df.dtypes if n != "ingest_date"]
    nulls = part.agg(*[F.count(F.when(F.col(f"`{n}`").isNull(), 1)).alias(f"n{i}") for i, (n, _) in enumerate(cols)])
    return nulls.select(F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(t).alias("type"),
                                                     (F.col(f"n{i}") > 0).alias("nullable"))
                                            for i, (n, t) in enumerate(cols)])).alias("s")).select("s.*")


def schema_drift(lake, table: str = "invoice_headers", schema_a: DataFrame | None = None,
                 schema_b: DataFrame | None = None) -> DataFrame:
    """Columns added, removed or changed (type or nullability) between two
    schemas of a table (default: its two latest extracts)."""
    if schema_a is None or schema_b is None:
        dates = lake.raw(table).select("ingest_date").distinct()
        last = dates.agg(F.max("ingest_date")).scalar()
        prev = dates.filter(F.col("ingest_date") < last).agg(F.max("ingest_date")).scalar()
        schema_a, schema_b = extract_schema(lake, table, prev), extract_schema(lake, table, last)
    norm = lambda s, tag: s.select(F.lower(F.trim("column_name")).alias("column_name"),
                                   F.col("type").alias(f"type_{tag}"), F.col("nullable").alias(f"null_{tag}"))
    j = norm(schema_a, "a").join(norm(schema_b, "b"), "column_name", "full")
    change = (F.when(F.col("type_a").isNull(), "added").when(F.col("type_b").isNull(), "removed")
              .when((F.col("type_a") != F.col("type_b")) | (F.col("null_a") != F.col("null_b")), "changed"))
    d = j.select("column_name", change.alias("change"), "type_a", "type_b").filter(F.col("change").isNotNull())
    breaking = d.filter(F.col("change").isin("removed", "changed")).select(F.lit(1)).limit(1).exists()
    return d.withColumn("verdict", F.when(breaking, "BREAKING").otherwise("COMPATIBLE"))


def freshness_status(lake, now=None) -> DataFrame:
    """Freshness of each versioned raw table from its latest ingest date
    (default now: one hour after the latest load of any of them)."""
    rows = [lake.raw(t).agg(F.max("ingest_date").cast("timestamp_ntz").alias("last_load"))
            .select(F.lit(t).alias("table_name"), "last_load") for t in VERSIONED_TABLES]
    u = reduce(DataFrame.unionByName, rows)
    now_c = (F.lit(now).cast("timestamp_ntz") if now is not None
             else u.agg(F.max("last_load") + F.expr("interval 1 hour")).scalar())
    lag = (F.unix_timestamp(now_c) - F.unix_timestamp(F.col("last_load"))) / 3600
    return u.select("table_name", "last_load", F.round(lag, 2).alias("lag_hours"),
                    F.when(F.col("last_load").isNull(), "CRITICAL").when(lag < 2, "OK").when(lag < 6, "WARN")
                    .when(lag < 24, "STALE").otherwise("CRITICAL").alias("status"))


def data_status(lake) -> DataFrame:
    """Latest valid sales date, lag to as_of and rows dated after tomorrow."""
    last = lake.valid_headers.agg(F.max("business_date")).scalar()
    fut = (lake.raw("invoice_headers").filter(F.col("doc_id").isNotNull()).dropDuplicates()
           .filter(F.to_date("doc_ts") > F.date_add(lake.as_of_col, 1)).agg(F.count(F.lit(1))).scalar())
    return lake.spark.range(1).select(last.alias("max_sales_date"),
                                      F.datediff(lake.as_of_col, last).cast("int").alias("lag_days"),
                                      fut.alias("future_rows"), lake.as_of_col.alias("snapshot_date"))


def stock_discrepancy_report(lake) -> DataFrame:
    """Products whose dormant-mart stock differs from the inventory stock."""
    d = lake.dormant_products.groupBy("product_id").agg(dsum("stock").cast("double").alias("dormant_stock"))
    inv = lake.current_stock_latest.groupBy("product_id").agg(dsum("stock").cast("double").alias("inventory_stock"))
    j = d.join(inv, "product_id", "left")
    diff = F.col("dormant_stock") - F.coalesce(F.col("inventory_stock"), F.lit(0.0))
    return (j.filter(~F.col("dormant_stock").eqNullSafe(F.col("inventory_stock")))
            .select("product_id", "dormant_stock", "inventory_stock", diff.alias("diff"), F.abs(diff).alias("abs_diff")))


def seller_coverage(lake) -> DataFrame:
    """Share of valid invoices without a seller."""
    g = lake.valid_headers.agg(F.count(F.lit(1)).alias("total_docs"),
                               F.count(F.when(F.col("seller_id").isNull(), 1)).alias("blank_docs"))
    pct = F.when(F.col("total_docs") > 0, F.round(F.col("blank_docs") / F.col("total_docs") * 100, 2))
    return g.select("total_docs", "blank_docs", pct.alias("blank_pct"), (pct < 50).alias("available"))


def chunk_coverage_audit(lake, n_chunks: int = 16) -> DataFrame:
    """Rows and distinct keys per hash chunk of the raw sales lines."""
    keys = ["doc_id", "doc_class", "product_id", "item"]
    df = lake.raw("invoice_lines").select(*keys)
    chunk = F.pmod(F.xxhash64(*[F.coalesce(F.col(k).cast("string"), F.lit("\u0000null")) for k in keys]
                              + [F.concat_ws("|", *[F.col(k).isNull().cast("string") for k in keys])]), F.lit(n_chunks))
    return df.groupBy(chunk.cast("int").alias("chunk")).agg(F.count(F.lit(1)).alias("row_count"),
                                                          F.count_distinct(F.struct(*keys)).alias("key_count"))


def layer_row_counts(lake) -> DataFrame:
    """Rows and distinct keys of each cleansed table, PASS when equal."""
    names = ["clean_sales_headers", "clean_sales_lines", "clean_purchase_docs", "clean_purchase_lines",
             "clean_stock_moves", "dim_product"]
    rows = [getattr(lake, n).agg(F.count(F.lit(1)).alias("row_count"),
                                 F.count_distinct(F.struct(*TABLE_KEYS[n])).alias("distinct_keys"))
            .select(F.lit(n).alias("table_name"), "row_count", "distinct_keys") for n in names]
    u = reduce(DataFrame.unionByName, rows)
    return u.withColumn("verdict", F.when((F.col("row_count") == F.col("distinct_keys")) & (F.col("row_count") > 0), "PASS")
                        .otherwise("FAIL"))


# The date that each dated table is partitioned or reported by.
TABLE_DATES = {
    "clean_sales_headers": "business_date", "clean_sales_lines": "business_date", "clean_purchase_docs": "business_date",
    "clean_purchase_lines": "business_date", "clean_stock_moves": "business_date",
    "daily_sales_sku": "business_date", "abc_monthly": "month",
}


def date_validity_check(lake, tables: list[str] | None = None) -> DataFrame:
    """Rows without a date and rows dated after ``as_of`` in each cleansed
    table and dated mart, PASS when there are none."""
    rows = [getattr(lake, t).agg(F.count_if(F.col(TABLE_DATES[t]).isNull()).alias("null_dates"),
                                 F.count_if(F.col(TABLE_DATES[t]) > lake.as_of_col).alias("future_dates"))
            .select(F.lit(t).alias("table_name"), "null_dates", "future_dates") for t in tables or TABLE_DATES]
    return reduce(DataFrame.unionByName, rows).withColumn(
        "verdict", F.when(F.col("null_dates") + F.col("future_dates") == 0, "PASS").otherwise("FAIL"))


# Columns each job reads from the raw tables.
REQUIRED_COLUMNS = {
    "invoice_headers": ["doc_id", "doc_class", "doc_ts", "customer_id", "seller_id", "payment_id", "payment_days",
                        "doc_total", "status", "ingest_date"],
    "invoice_lines": ["doc_id", "doc_class", "product_id", "item", "qty", "unit_price", "discount_amt", "line_total",
                      "unit_cost", "warehouse_id", "ingest_date"],
    "purchase_docs": ["doc_id", "doc_class", "doc_ts", "supplier_id", "payment_id", "doc_total", "status", "ingest_date"],
    "purchase_lines": ["doc_id", "doc_class", "product_id", "item", "qty", "unit_cost", "line_total", "ingest_date"],
    "stock_moves": ["move_id", "product_id", "warehouse_id", "move_date", "doc_name", "qty", "balance_after",
                    "cost_value", "ingest_date"],
    "products": ["product_id", "product_name", "pack", "unit_cost", "last_cost", "price_inc_tax", "active",
                 "category_id", "line_id", "supplier_id", "embedding", "created_date"],
}


def required_schema_check(lake, required: list[tuple[str, str]] | None = None) -> DataFrame:
    """PASS when every (table, column) a job reads exists."""
    pairs = required or [(t, c) for t, cols in REQUIRED_COLUMNS.items() for c in cols]
    present = []
    for t in sorted({t for t, _ in pairs}):
        try:
            cols = {c.lower() for c in lake.raw(t).columns}
        except AnalysisException:
            cols = set()
        present += [(t, c) for c in cols]
    spark = lake.spark
    req = spark.createDataFrame(pairs, "table_name string, column_name string")
    have = spark.createDataFrame(present, "table_name string, _c string").withColumn("present", F.lit(True))
    j = req.join(have, (req.table_name == have.table_name) & (F.lower(req.column_name) == have._c), "left").select(
        req.table_name, req.column_name, F.coalesce("present", F.lit(False)).alias("present"))
    missing = j.filter(~F.col("present")).select(F.lit(1)).limit(1).exists()
    return j.withColumn("verdict", F.when(missing, "FAIL").otherwise("PASS"))


def _best_date(df: DataFrame) -> F.Column | None:
    types = dict(df.dtypes)
    for c in ("doc_ts", "move_date"):
        if c in types:
            return F.to_date(F.col(c))
    if "ingest_date" in types:
        return F.col("ingest_date")
    for c, t in df.dtypes:
        if t == "date" or t.startswith("timestamp"):
            return F.to_date(F.col(c))
    return None


def table_catalog(lake) -> DataFrame:
    """Rows, latest date, entirely null columns and warnings of every raw
    table, one aggregation pass per table."""
    rows = []
    for t in RAW_TABLES:
        df = lake.raw(t)
        best = _best_date(df)
        aggs = [F.count(F.lit(1)).alias("row_count"),
                (F.max(best) if best is not None else F.lit(None).cast("date")).alias("max_date")]
        aggs += [F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]
        g = df.agg(*aggs)
        names = F.array(*[F.when((F.col(f"c{i}") == 0) & (F.col("row_count") > 0), F.lit(c)) for i, c in enumerate(df.columns)])
        all_null = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
        warn = F.array_sort(F.filter(F.array(F.when(F.col("row_count") == 0, F.lit("empty")),
                                              F.when(F.year("max_date") > F.year(lake.as_of_col), F.lit("future_year"))),
                                     lambda x: x.isNotNull()))
        rows.append(g.select(F.lit(t).alias("table_name"), "row_count", "max_date", all_null.alias("all_null_columns"),
                             warn.alias("warnings")))
    return reduce(DataFrame.unionByName, rows)
