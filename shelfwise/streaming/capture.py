"""Streaming capture of sales documents and lines.

Extract files arrive in inbox folders; file-source streams pick up new files
and their checkpoints replace the high-water mark of a polling loader (no row
is skipped when several rows share a timestamp, and a restart resumes exactly
after the last committed batch).

Headers and lines may arrive in any order. Each stream keeps the latest version
of its records in a table that is partitioned by document, so nothing waits in
a stream's memory: a line without header lies in its table until the header
comes, however late, and a batch reads and writes only the partitions of its
own documents. Documents that have both are put into the cleansed tables by
business date, from which the daily mart and the hourly sales are recomputed
for the dates that the batch touched. All of it can be repeated: replaying a
batch after a failure gives the same tables.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.defaults import MIN_BUSINESS_DATE
from shelfwise.functions import dsum, r
from shelfwise.operators import latest_by
from shelfwise.plans import silver
from shelfwise.plans.lake import Lake
from shelfwise.session import checkpoint_dir, scratch_dir, stored

#: Partitions of the version tables. On a cluster, choose it so that one holds about a hundred megabytes.
BUCKETS = 32
#: A backlog of any size takes about so many batches.
BACKLOG_BATCHES = 3
LEDGER_SCHEMA = "rows_in bigint, seconds double, status string, error string"


def stage_extracts(df: DataFrame, inbox: str) -> None:
    """Split a raw table into one extract folder per ingest month, the way
    the source delivers them (used to replay history through the stream)."""
    (df.withColumn("ingest_month", F.date_format("ingest_date", "yyyy-MM")).hint("rebalance", "ingest_month")
     .write.mode("overwrite").partitionBy("ingest_month").parquet(inbox))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _replace_partitions(df: DataFrame, path: str, column: str) -> None:
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


class VersionTable:
    """The latest version of every record of a document table, partitioned by document."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: list[str], buckets: int = BUCKETS):
        self.spark, self.path, self.keys, self.order, self.buckets = spark, path, keys, order, buckets

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_bucket", F.pmod(F.xxhash64(*silver.DOC_KEY), F.lit(self.buckets)).cast("int"))

    def read(self, documents: DataFrame | None = None) -> DataFrame | None:
        """All records, or those of the given documents from their partitions only; None while there are none."""
        rows = _read_or_none(self.spark, self.path)
        if rows is None or documents is None:
            return rows and rows.drop("_bucket")
        touched = [x[0] for x in self.with_bucket(documents).select("_bucket").distinct().collect()]  # at most one number for each bucket
        return rows.filter(F.col("_bucket").isin(touched)).drop("_bucket").join(documents, silver.DOC_KEY, "left_semi")

    def merge(self, latest: DataFrame) -> None:
        """Keep the later of the stored and the given version of each record; other partitions stay as they are."""
        new = self.with_bucket(latest)
        touched = [x[0] for x in new.select("_bucket").distinct().collect()]
        old = _read_or_none(self.spark, self.path)
        if old is None:
            _replace_partitions(new, self.path, "_bucket")
            return
        both = old.filter(F.col("_bucket").isin(touched)).select(*new.columns).unionByName(new)
        _replace_partitions(stored(latest_by(both, [*self.keys, "_bucket"], self.order), "versions"), self.path, "_bucket")


def hourly_sales(headers: DataFrame) -> DataFrame:
    """Valid documents per clock hour of doc_ts."""
    v = headers.filter(F.col("status") == "B")
    g = v.groupBy(F.date_trunc("hour", "doc_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("docs"), F.round(dsum("doc_total"), 2).alias("_rev"))
    return g.select("window_start", "docs", F.col("_rev").cast("double").alias("revenue"),
                    r(F.col("_rev") / F.col("docs")).alias("avg_ticket"))


class SalesCapture:
    """Tables that the header and line streams maintain under ``out``.

    ``on_headers`` and ``on_lines`` take the streams' batches. They write the
    same tables, so the two streams run in turn. The daily mart is kept if the
    product and warehouse dimensions are given.
    """

    def __init__(self, spark: SparkSession, out: str, as_of: date, products: DataFrame | None = None, warehouses: DataFrame | None = None):
        self.spark, self.out, self.as_of, self.products, self.warehouses = spark, out, as_of, products, warehouses
        self.headers = VersionTable(spark, f"{out}/header_versions", silver.DOC_KEY, ["ingest_date", "doc_total", "status"])
        self.lines = VersionTable(spark, f"{out}/line_versions", silver.LINE_KEY, ["ingest_date", "line_total"])

    def on_headers(self, batch: DataFrame, batch_id: int) -> None:
        latest = stored(silver.latest_sales_headers(batch.drop("ingest_month")), "headers")
        documents = latest.select(*silver.DOC_KEY)
        # Dates of the documents as they were and as they are. They are noted before anything changes: a replay no longer sees the old ones.
        dates = latest.select(F.to_date("doc_ts").alias("day"))
        for known in (self.headers.read(documents), _read_or_none(self.spark, f"{self.out}/_touched")):
            if known is not None:
                dates = dates.unionByName(known.select(F.to_date("doc_ts").alias("day")) if "doc_ts" in known.columns
                                          else known.filter(F.col("batch") == batch_id).select("day"))
        dates = stored(dates.filter(F.col("day").between(MIN_BUSINESS_DATE, self.as_of)).distinct(), "days")
        _replace_partitions(dates.withColumn("batch", F.lit(batch_id)), f"{self.out}/_touched", "batch")
        self.headers.merge(latest)
        self._refresh(documents, [x[0] for x in dates.collect()])  # one value for each day

    def on_lines(self, batch: DataFrame, batch_id: int) -> None:
        latest = stored(silver.latest_sales_lines(batch.drop("ingest_month")), "lines")
        self.lines.merge(latest)
        documents = latest.select(*silver.DOC_KEY).distinct()
        known = self.headers.read(documents)
        if known is not None:
            days = silver.keep_current(known, self.as_of).select("business_date").distinct().collect()
            self._refresh(documents, [x[0] for x in days])

    def _refresh(self, documents: DataFrame, days: list[date]) -> None:
        """Bring the given documents, and all that is derived from their days, up to date."""
        if not days:
            return
        headers = silver.keep_current(self.headers.read(documents), self.as_of).select(*HEADER_COLUMNS)
        heads = self._replace_documents("clean_sales_headers", headers, documents, days)
        self._write_days("hourly_sales", hourly_sales(heads).withColumn("business_date", F.to_date("window_start")), days)
        lines = self.lines.read(documents)
        if lines is not None:
            dated = lines.join(headers.select(*silver.DOC_KEY, "business_date", "status"), silver.DOC_KEY).drop("ingest_date")
            sold = self._replace_documents("clean_sales_lines", dated, documents, days)
            if self.products is not None:
                mart = Lake(self.spark, "", self.as_of, tables={
                    "clean_sales_lines": sold, "dim_product": self.products, "dim_warehouse": self.warehouses}).daily_sales_sku
                self._write_days("daily_sales_sku", mart, days)

    def _replace_documents(self, table: str, rows: DataFrame, documents: DataFrame, days: list[date]) -> DataFrame:
        """Put the documents' rows in place of their old ones; returns all rows of the days."""
        before = self.read(table)
        if before is not None:
            others = before.filter(F.col("business_date").isin(days)).join(documents, silver.DOC_KEY, "left_anti")
            rows = rows.unionByName(others.select(*rows.columns))
        rows = stored(rows, table)
        self._write_days(table, rows, days)
        return rows

    def _write_days(self, table: str, rows: DataFrame, days: list[date]) -> None:
        """Replace the table's partitions of these days; a day without rows keeps a marker, so that its old rows go too."""
        marker = self.spark.createDataFrame([(d, True) for d in days], "business_date date, _empty boolean")
        _replace_partitions(rows.withColumn("_empty", F.lit(False)).unionByName(marker, allowMissingColumns=True), f"{self.out}/{table}", "business_date")

    def read(self, table: str) -> DataFrame | None:
        """A maintained table: clean_sales_headers, clean_sales_lines, hourly_sales or daily_sales_sku."""
        rows = _read_or_none(self.spark, f"{self.out}/{table}")
        return rows if rows is None else rows.filter("not _empty").drop("_empty")


HEADER_COLUMNS = ["doc_id", "doc_class", "doc_ts", "business_date", "customer_id", "seller_id", "payment_id", "payment_days", "doc_total", "status"]


def recorded(handler: Callable[[DataFrame, int], None], ledger: str, stream: str) -> Callable[[DataFrame, int], None]:
    """The handler, leaving one row for each batch in the run ledger: rows, seconds, status and error.

    A batch that failed and succeeds when it is run again ends as 'success'."""
    def run(batch: DataFrame, batch_id: int) -> None:
        began, error = time.monotonic(), None
        try:
            handler(batch, batch_id)
        except Exception as problem:
            error = f"{type(problem).__name__}: {str(problem)[:200]}"
            raise
        finally:
            row = (None if error else batch.count(), time.monotonic() - began, "failed" if error else "success", error)
            (batch.sparkSession.createDataFrame([row], LEDGER_SCHEMA).withColumn("stream", F.lit(stream)).withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("stream", "batch_id").parquet(ledger))
    return run


def run_stream(spark: SparkSession, inbox: str, schema, handler, out: str, stream: str, files_per_batch: int = 16) -> None:
    """Run a file-source stream over ``inbox`` until every available file is
    processed. Its checkpoint and the run ledger lie under ``out``.

    The documents of a batch lie in all partitions of the stored tables, so each
    batch reads and writes much of them. A large backlog therefore comes in larger
    batches instead of more: its cost grows with its size, not with the square."""
    files_per_batch = max(files_per_batch, math.ceil(len(spark.read.schema(schema).parquet(inbox).inputFiles()) / BACKLOG_BATCHES))
    (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)
     .writeStream.foreachBatch(recorded(handler, f"{out}/_run_ledger", stream)).option("checkpointLocation", f"{out}/_checkpoint_{stream}")
     .trigger(availableNow=True).start().awaitTermination())


def staged_schema(df: DataFrame):
    return df.withColumn("ingest_month", F.lit("").cast("string")).schema


def _captured(lake, out: str, streams: dict[str, str], marts: bool = False) -> SalesCapture:
    """Send the extracts of the raw tables through their streams, one stream after the other."""
    checkpoint_dir(lake.spark)
    capture = SalesCapture(lake.spark, out, lake.as_of, *((lake.dim_product, lake.dim_warehouse) if marts else ()))
    for stream, table in streams.items():
        inbox = f"{out}/inbox_{stream}"
        stage_extracts(lake.raw(table), inbox)
        run_stream(lake.spark, inbox, staged_schema(lake.raw(table)), getattr(capture, f"on_{stream}"), out, stream)
    return capture


def incremental_sales_capture(lake, out: str | None = None) -> DataFrame:
    """The cleansed header table after all extracts have gone through the
    capture streams, which keep the daily sales mart as well."""
    capture = _captured(lake, out or scratch_dir(lake.spark, "capture"), {"lines": "invoice_lines", "headers": "invoice_headers"}, marts=True)
    return capture.read("clean_sales_headers").select(*HEADER_COLUMNS)


def hourly_sales_stream(lake, out: str | None = None) -> DataFrame:
    """Hourly valid sales maintained by the header stream."""
    return _captured(lake, out or scratch_dir(lake.spark, "hourly"), {"headers": "invoice_headers"}).read("hourly_sales").drop("business_date")


def sales_lines_capture_stream(lake, out: str | None = None) -> DataFrame:
    """All current sales lines after their streams have run; lines have their
    header's date and status once the header has landed, however late."""
    capture = _captured(lake, out or scratch_dir(lake.spark, "lines-capture"), {"lines": "invoice_lines", "headers": "invoice_headers"})
    return lines_with_headers(capture.lines.read(), capture.read("clean_sales_headers"))


def lines_with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Current lines with their current header's date and status (null and
    header_found false while the header is missing)."""
    h = headers.select(*silver.DOC_KEY, "business_date", "status", F.lit(True).alias("_h"))
    return lines.join(h, silver.DOC_KEY, "left").select(
        *silver.LINE_KEY, "qty", "line_total", "business_date", "status",
        F.coalesce("_h", F.lit(False)).alias("header_found"))
