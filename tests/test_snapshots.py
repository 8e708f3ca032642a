"""Jobs that store tables: each period once, each source column as text."""

from __future__ import annotations

from datetime import date
from shelfwise.plans.lake import Lake
from shelfwise.sources.extract import mapped_source_extract


def test_extract_maps_columns_to_text(spark, small_dir, tmp_path):
    rows = spark.createDataFrame([("1", 2.5), ("1", 2.5), (" ", None)], "id string, price double")
    tables = {"products": rows, "warehouses": rows.limit(0)}
    columns = [("id", "code"), ("price", "price"), (None, "branch"), ("colour", "colour")]
    run = lambda products: mapped_source_extract(
        Lake(spark, small_dir, tables=tables | {"products": products}),
        {"products": ("raw_products", columns), "warehouses": ("raw_warehouses", columns)}, str(tmp_path)).collect()
    want = {("raw_products", "code", "products", "id", 3, 3), ("raw_products", "price", "products", "price", 3, 2),
            ("raw_products", "branch", "products", None, 3, 0), ("raw_products", "colour", "products", None, 3, 0)}
    assert {tuple(r) for r in run(rows)} == {tuple(r) for r in run(rows)} == want
    assert run(rows.limit(0)) == []
    stored = spark.read.parquet(f"{tmp_path}/raw_products")
    assert {t for _, t in stored.dtypes} == {"string"}
    assert sorted(tuple(r) for r in stored.select("code", "price").collect() if r.price) == [("1", "2.5")] * 2
