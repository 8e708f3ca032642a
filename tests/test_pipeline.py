"""Idempotent writes and quality gates of the batch jobs, on small inputs
the tests build from the smallest tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.plans import quality, rebuild
from shelfwise.plans.lake import Lake
from shelfwise.sources import landing

AS_OF = date(2026, 6, 30)


def test_landing_resumes_in_date_order(spark, small_dir, tmp_path, monkeypatch):
    raw = spark.read.parquet(f"{small_dir}/invoice_headers.parquet")
    dates = [r[0] for r in raw.select("ingest_date").distinct().orderBy("ingest_date").limit(6).collect()]
    part, target = raw.filter(F.col("ingest_date").isin(dates)), str(tmp_path)
    land = lambda df, **how: landing.land_table(df, target, "invoice_headers", dates_per_write=2, **how)
    manifest = lambda: {r.ingest_date: r.count_check for r in landing.read_manifest(spark, target, "invoice_headers").collect()}
    # A write that loses rows of the fourth date: the run stops there.
    count = landing.stored_counts
    monkeypatch.setattr(landing, "stored_counts", lambda *a: {d: n - (d == dates[3]) for d, n in count(*a).items()})
    with pytest.raises(landing.LandingError, match=str(dates[3])):
        land(part)
    assert manifest() == dict(zip(dates, ["OK", "OK", "OK", "MISMATCH"]))
    monkeypatch.undo()
    land(part)                 # lands the three pending dates only
    land(part, force=True)     # replaces, never appends
    land(part)                 # nothing pending
    stored = spark.read.parquet(f"{target}/invoice_headers")
    assert manifest() == dict.fromkeys(dates, "OK")
    assert stored.count() == part.count() and stored.exceptAll(part.select(*stored.columns)).count() == 0
    for day in (dates[0], None):
        want = part.filter(F.col("ingest_date") == F.lit(day or dates[-1]))
        assert landing.read_landed(spark, target, "invoice_headers", day).count() == want.count() > 0


def test_manifest_check_finds_missing_and_short_dates(spark, small_dir):
    lake = Lake(spark, small_dir, AS_OF)
    right = landing.manifest_count_check(lake).collect()
    assert {(r.status, r.overall) for r in right} == {("OK", "PASS")} and len({r.table_name for r in right}) == 5
    counts = spark.createDataFrame([(r.table_name, r.ingest_date, r.actual - (r.table_name == "stock_moves")) for r in right if r.table_name != "purchase_docs"],
                                   "table_name string, ingest_date date, row_count bigint")
    got = {r.table_name: (r.status, r.overall) for r in landing.manifest_count_check(lake, counts).collect()}
    assert got == {"invoice_headers": ("OK", "FAIL"), "invoice_lines": ("OK", "FAIL"), "purchase_lines": ("OK", "FAIL"),
                   "stock_moves": ("MISMATCH", "FAIL"), "purchase_docs": ("MISSING", "FAIL")}


def test_silver_gate_fails_on_duplicate_keys(spark, small_dir):
    lake = Lake(spark, small_dir, AS_OF)
    dup = lake.clean_sales_headers.unionByName(lake.clean_sales_headers.limit(3))
    bad = Lake(spark, small_dir, AS_OF, tables={"clean_sales_headers": dup})
    rules = quality.silver_quality_gate(bad)
    got = {(r.table_name, r.rule): r.affected_rows for r in rules.collect()}
    assert got[("clean_sales_headers", "duplicate_pk")] == 3
    with pytest.raises(quality.QualityGateError):
        quality.enforce_gate(rules)
    assert not quality.silver_quality_gate(lake).filter(F.col("severity") == "CRITICAL").count()


def test_gate_counts_its_rules_once(spark, tmp_path):
    # The time of counting stands in for a rule's name.
    rules = spark.range(1).select(F.lit("t").alias("table_name"), F.current_timestamp().cast("string").alias("rule"),
                                  F.lit(1).cast("bigint").alias("affected_rows"), F.lit("WARNING").alias("severity"))
    verdict = quality.enforce_gate(rules, str(tmp_path / "runs"))
    assert verdict.collect() == spark.read.parquet(str(tmp_path / "runs")).collect()


def test_rebuild_without_a_raw_table_writes_nothing(spark, small_dir, tmp_path):
    names = ["invoice_headers", "purchase_docs", "purchase_lines", "stock_moves", "products", "parties", "warehouses"]
    tables = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in names}
    with pytest.raises(AnalysisException):
        rebuild.nightly_rebuild(Lake(spark, str(tmp_path / "nowhere"), AS_OF, tables=tables), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_exported_marts_build_on_written_tables(spark, small_dir, tmp_path, monkeypatch):
    from shelfwise.plans import marts
    read, build = [], marts.coverage_days

    def coverage_days(lake):
        read.extend(lake.daily_sales_sku.inputFiles())
        return build(lake)

    monkeypatch.setattr(marts, "coverage_days", coverage_days)
    got = rebuild.export_marts(Lake(spark, small_dir), ["daily_sales_sku", "coverage_days"], str(tmp_path))
    assert got.where("error is null").count() == 2
    assert read and all(f"{tmp_path}/daily_sales_sku/" in f for f in read)
