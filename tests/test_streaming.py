"""The capture streams end in exactly the batch tables, also when a stream
stops halfway, fails in a batch, or gets headers long after their lines."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from compare import compare
from rawrows import header, line, raw_table
from shelfwise.plans.lake import Lake
from shelfwise.streaming import capture

AS_OF = date(2026, 6, 30)


def _arrive(rows, inbox):
    rows.withColumn("ingest_month", F.date_format("ingest_date", "yyyy-MM")).repartition("ingest_month").write.mode("append").partitionBy("ingest_month").parquet(inbox)


def test_capture_resumes_to_the_batch_tables(spark, small_dir, tmp_path):
    recent = F.col("ingest_date") >= F.lit(date(2026, 2, 1))
    tables = {t: spark.read.parquet(f"{small_dir}/{t}.parquet").filter(recent) for t in ("invoice_headers", "invoice_lines")}
    lake, out = Lake(spark, small_dir, AS_OF, tables=tables), str(tmp_path)
    new = lambda: capture.SalesCapture(spark, out, AS_OF, lake.dim_product, lake.dim_warehouse)
    half = F.col("ingest_date") < F.lit(date(2026, 4, 10))
    broken = [True]

    def on_headers(batch, batch_id):
        new().on_headers(batch, batch_id)
        if batch_id == 1 and broken:  # stops after it has written its tables, before the stream has noted it
            broken.clear()
            raise RuntimeError("stopped")

    def run(stream, handler):
        capture.run_stream(spark, f"{out}/in_{stream}", capture.staged_schema(tables[f"invoice_{stream}"]), handler, out, stream, files_per_batch=2)

    for part in (half, ~half):
        for stream in ("headers", "lines"):  # headers first: lines then find them waiting
            _arrive(tables[f"invoice_{stream}"].filter(part), f"{out}/in_{stream}")
        try:
            run("headers", on_headers)
        except Exception as error:
            assert "stopped" in str(error)
            failed = spark.read.parquet(f"{out}/_run_ledger").where("status = 'failed'").collect()
            assert [(r.stream, r.batch_id) for r in failed] == [("headers", 1)] and "stopped" in failed[0].error
            run("headers", on_headers)
        run("lines", lambda batch, batch_id: new().on_lines(batch, batch_id))
    got = new()
    for table in ("clean_sales_headers", "clean_sales_lines", "daily_sales_sku"):
        want = getattr(lake, table)
        assert not compare(got.read(table).select(*want.columns), want.toPandas())
    assert not compare(got.read("hourly_sales").drop("business_date"), capture.hourly_sales(lake.clean_sales_headers).toPandas())
    ledger = spark.read.parquet(f"{out}/_run_ledger")
    assert {r.stream for r in ledger.collect()} == {"headers", "lines"} and not ledger.where("status <> 'success'").count()


def test_small_batch_touches_few_partitions(spark, small_dir, tmp_path):
    # Made-up sales: 300 documents, then a corrected one that moves to another day, and a header that comes a year late.
    day = lambda i: f"2025-0{1 + i % 6}-1{i % 10} 10:00:00"
    heads = [header(f"D{i}", day(i), 10, ingest=date(2025, 7, 1)) for i in range(300)]
    lines = [line(f"D{i}", "P1", 1, 1, 10) for i in range(301)]
    sales = capture.SalesCapture(spark, str(tmp_path), AS_OF)
    sales.on_lines(raw_table(spark, "invoice_lines", lines), 0)
    sales.on_headers(raw_table(spark, "invoice_headers", heads), 0)
    files = lambda: {p: p.stat().st_mtime_ns for p in tmp_path.glob("*/*=*/*.parquet")}
    before = files()
    late = [header("D7", "2025-03-03 09:00:00", 12, ingest=date(2025, 7, 2)), header("D300", "2025-03-03 12:00:00", 10, ingest=date(2026, 6, 1))]
    sales.on_headers(raw_table(spark, "invoice_headers", late), 1)
    written = {(p.parent.parent.name, p.parent.name) for p, at in files().items() if before.get(p) != at}
    assert len([w for w in written if w[0] == "header_versions"]) <= 2 and not any(w[0] == "line_versions" for w in written)
    assert {w[1] for w in written if w[0] == "clean_sales_lines"} == {"business_date=2025-03-03", f"business_date={day(7)[:10]}"}
    sold = {r.doc_id: r.business_date for r in sales.read("clean_sales_lines").collect()}
    assert len(sold) == 301 and sold["D7"] == sold["D300"] == date(2025, 3, 3)


def test_lines_wait_for_late_headers(spark, small_dir):
    lake = Lake(spark, small_dir, AS_OF, tables={
        "invoice_headers": raw_table(spark, "invoice_headers", [header("A", datetime(2026, 5, 1), 5, ingest=date(2026, 6, 2)), header("B", datetime(2026, 5, 2), 5, status="A")]),
        "invoice_lines": raw_table(spark, "invoice_lines", [line(d, "P", 1, 1, 5) for d in "ABC"])})
    got = {r.doc_id: (r.business_date, r.status, r.header_found) for r in capture.sales_lines_capture_stream(lake).collect()}
    assert got == {"A": (date(2026, 5, 1), "B", True), "B": (date(2026, 5, 2), "A", True), "C": (None, None, False)}
    assert capture.hourly_sales_stream(lake).count() == 1 and capture.incremental_sales_capture(lake).count() == 2
