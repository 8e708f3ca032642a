"""Reachability between tables, and several stores rebuilt side by side."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from shelfwise.plans import lineage, rebuild, stores
from shelfwise.plans.lake import Lake

AS_OF = date(2026, 6, 30)


def test_chains_circles_and_repeats(spark):
    pairs = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "x"), (None, "a"), ("a", None)]
    chain = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(40)]
    got = {(r.source, r.target): r.distance for r in lineage.reachable(spark.createDataFrame(pairs + chain, "source string, target string")).collect()}
    want = {("a", "b"): 1, ("a", "c"): 2, ("a", "d"): 3, ("b", "c"): 1, ("b", "a"): 2, ("b", "d"): 2, ("c", "a"): 1, ("c", "b"): 2, ("c", "d"): 1}
    assert got == want | {(f"n{i:02d}", f"n{j:02d}"): j - i for i in range(41) for j in range(i + 1, 41)}


def test_stores_never_mix(spark, small_dir, tmp_path):
    """Two stores with the same ids, one of them without its sales documents of one class, and one without sales lines."""
    cut = F.col("ingest_date") >= F.lit(date(2026, 6, 10))
    names = ["invoice_headers", "invoice_lines", "purchase_docs", "purchase_lines", "stock_moves"]
    raw = {n: spark.read.parquet(f"{small_dir}/{n}.parquet").filter(cut) for n in names}
    raw |= {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("products", "parties", "warehouses")}
    sales = ("invoice_headers", "invoice_lines")
    some = raw | {n: raw[n].filter("trim(doc_class) = 'PO'") for n in sales}
    lake = lambda tables: Lake(spark, str(tmp_path / "nothing"), AS_OF, tables=tables)
    out = str(tmp_path / "out")
    got = stores.rebuild_stores({"south": lake({n: df for n, df in raw.items() if n != "invoice_lines"}), "north": lake(some), "main": lake(raw)}, out)
    rows = {}
    for r in got.collect():
        rows.setdefault(r.store, {})[r.table_name] = r.row_count
    assert rows["south"] == {"nightly_rebuild": 0} and got.where("store = 'south'").first().status == "failed"
    assert set(rows["main"]) == set(rows["north"]) == set(rebuild.SILVER_TABLES + rebuild.GOLD_TABLES)
    for store, tables in (("main", raw), ("north", some)):
        assert rows[store]["clean_sales_lines"] == lake(tables).clean_sales_lines.count() > 0
        want = lake(tables).clean_sales_headers
        assert rebuild.read_table(spark, f"{out}/store={store}/clean_sales_headers", want).exceptAll(want).count() == 0
    assert rows["north"]["clean_sales_headers"] < rows["main"]["clean_sales_headers"]
