"""Copy of the store's source tables into raw tables by a declared column map."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from shelfwise.session import scratch_dir

#: Per source table: its raw table, and pairs of source column (None: has no source) and raw column.
Mapping = dict[str, tuple[str, list[tuple[str | None, str]]]]

SOURCE_TABLES = ("products", "warehouses", "invoice_headers", "invoice_lines", "purchase_docs", "purchase_lines", "stock_moves")
RENAMED = {"invoice_headers": {"discount_total": "discount", "vat_total": "vat", "tax_total": "tax"}}
WITHOUT_SOURCE = {"invoice_headers": ["alt_company_id"]}
LEFT_OUT = {"products": {"embedding"}}


def default_mapping(lake) -> Mapping:
    """Every column under its own name, but for the exceptions above."""
    return {t: (f"raw_{t}", [(c, RENAMED.get(t, {}).get(c, c)) for c in lake.raw(t).columns if c not in LEFT_OUT.get(t, ())]
                + [(None, c) for c in WITHOUT_SOURCE.get(t, ())]) for t in SOURCE_TABLES}


def mapped_source_extract(lake, mapping: Mapping | None = None, out: str | None = None,
                          only: tuple[str, str] | None = None) -> DataFrame:
    """Write every source table to ``out/<raw table>`` with all values as text.

    ``only`` names a source column and the value that rows must have there,
    such as the status of active documents; tables without the column are
    copied whole.

    A raw column without a source column, or with one that the table lacks, is
    null. A rerun replaces raw tables; that of an empty source stays as it was.
    Returns one row per raw column: its source, the table's rows and how many
    of them have a value.
    """
    out = out or scratch_dir(lake.spark, "mapped-extract")
    parts = []
    for table, (raw_table, columns) in (mapping or default_mapping(lake)).items():
        source = lake.raw(table)
        if only and only[0] in source.columns:
            source = source.filter(F.col(f"`{only[0]}`") == only[1])
        if source.isEmpty():
            continue
        found = [(c if c in source.columns else None, raw) for c, raw in columns]
        text = source.select(*[(F.col(f"`{c}`") if c else F.lit(None)).cast("string").alias(raw) for c, raw in found])
        text.write.mode("overwrite").parquet(f"{out}/{raw_table}")
        counted = lake.spark.read.schema(text.schema).parquet(f"{out}/{raw_table}").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array(*[F.struct(F.lit(raw).alias("raw_column"), F.lit(c).cast("string").alias("source_column"),
                               F.count(f"`{raw}`").alias("filled")) for c, raw in found]).alias("columns"))
        parts.append(counted.select("row_count", F.explode("columns").alias("c")).select(
            F.lit(raw_table).alias("raw_table"), "c.raw_column", F.lit(table).alias("source_table"), "c.source_column",
            "row_count", "c.filled"))
    if not parts:
        return lake.spark.createDataFrame([], "raw_table string, raw_column string, source_table string, source_column string, "
                                              "row_count bigint, filled bigint")
    return reduce(DataFrame.unionByName, parts)
