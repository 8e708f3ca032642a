"""Build small raw tables in the source's own schema for golden tests."""

from __future__ import annotations

import os
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def data_dir() -> Path:
    """The folder of the test tables, from TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


def raw_schema(spark: SparkSession, table: str):
    return spark.read.parquet(str(data_dir() / "sf0.001" / f"{table}.parquet")).schema


def raw_table(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Rows given as dicts of the columns that matter; others are null."""
    schema = raw_schema(spark, table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def header(doc, ts, total, status="B", cls="FV", ingest=None, **kw):
    ts = ts if isinstance(ts, datetime) else datetime.fromisoformat(ts)
    return {"doc_id": doc, "doc_class": cls, "doc_ts": ts, "doc_total": float(total), "status": status,
            "ingest_date": ingest or ts.date(), **kw}


def line(doc, product, item, qty, price, cls="FV", ingest=None, **kw):
    return {"doc_id": doc, "doc_class": cls, "product_id": product, "item": item, "qty": float(qty),
            "unit_price": float(price), "line_total": float(qty) * float(price), "ingest_date": ingest or date(2026, 1, 1),
            **kw}
