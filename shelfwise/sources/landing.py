"""Raw layer landing: every extract stored unchanged under its ingest date.

Pending dates are landed in date order, a group of dates at a time, so a run
that stops halfway leaves all dates up to one and the next run goes on from
there. A stored partition is replaced, never appended to. Rows are counted
while they are written; a date is landed once the manifest, a table beside the
landed ones, says that as many rows were stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.sources.raw import VERSIONED_TABLES

MANIFEST_SCHEMA = "table_name string, ingest_date date, row_count bigint, column_count int, count_check string"


class LandingError(RuntimeError):
    """Stored rows of a table differ from those that were written."""


def read_manifest(spark: SparkSession, target: str, table: str | None = None) -> DataFrame:
    """One row for each landed date of each table (or of one)."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{target}/_manifest").select(*[c.split()[0] for c in MANIFEST_SCHEMA.split(", ")])
    except AnalysisException:
        rows = spark.createDataFrame([], MANIFEST_SCHEMA)
    return rows if table is None else rows.filter(F.col("table_name") == table)


def read_landed(spark: SparkSession, target: str, table: str, ingest_date: date | None = None) -> DataFrame:
    """The extract of one landed date (default: the latest); reads that partition only."""
    rows = spark.read.parquet(f"{target}/{table}")
    latest = read_manifest(spark, target, table).filter("count_check = 'OK'").agg(F.max("ingest_date")).first()[0]
    return rows.filter(F.col("ingest_date") == F.lit(ingest_date or latest))


def stored_counts(spark: SparkSession, path: str, dates: list[date]) -> dict[date, int]:
    """Rows stored under each of the dates."""
    rows = spark.read.parquet(path).filter(F.col("ingest_date").isin(dates)).groupBy("ingest_date").count()
    return {r.ingest_date: r["count"] for r in rows.collect()}


def land_table(df: DataFrame, target: str, table: str, force: bool = False, dates_per_write: int = 120) -> None:
    """Store the pending ingest dates of one raw table (all with ``force``)
    under ``target/table`` and note them in the manifest.

    Raises LandingError at the first group of dates of which not all rows are
    stored; later dates then stay pending.
    """
    spark, path = df.sparkSession, f"{target}/{table}"
    # One entry for each day of extracts, whatever their size.
    known = {r.ingest_date: r for r in read_manifest(spark, target, table).collect()}
    landed = set() if force else {d for d, r in known.items() if r.count_check == "OK"}
    dates = [r[0] for r in df.select("ingest_date").distinct().orderBy("ingest_date").collect() if r[0] not in landed]
    for first in range(0, len(dates), dates_per_write):
        group = dates[first:first + dates_per_write]
        seen = Observation()
        # The rows are observed behind the shuffle, in the tasks that write them.
        rows = df.filter(F.col("ingest_date").between(group[0], group[-1]) & F.col("ingest_date").isin(group)).hint("rebalance", "ingest_date")
        (rows.observe(seen, *[F.count_if(F.col("ingest_date") == d).alias(d.isoformat()) for d in group])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date").parquet(path))
        read, stored = seen.get, stored_counts(spark, path, group)
        wrong = [d for d in group if read[d.isoformat()] != stored.get(d, 0)]
        known |= {d: (table, d, stored.get(d, 0), len(df.columns) - 1, "MISMATCH" if d in wrong else "OK") for d in group}
        (spark.createDataFrame([known[d] for d in sorted(known)], MANIFEST_SCHEMA).drop("table_name").coalesce(1)
         .write.mode("overwrite").parquet(f"{target}/_manifest/table_name={table}"))
        if wrong:
            raise LandingError(f"{table}: stored rows differ from those written on {', '.join(map(str, wrong[:10]))}")


def raw_extract_landing(lake, target: str | None = None, force: bool = False,
                        tables=VERSIONED_TABLES) -> DataFrame:
    """Land every versioned raw table under ``target/<table>`` by ingest date
    and return the manifest. A table whose counts differ stops there; the
    others are landed before the error is raised."""
    from shelfwise.session import scratch_dir
    target = target or scratch_dir(lake.spark, "raw-landing")

    def land(table: str) -> str | None:
        try:
            land_table(lake.raw(table), target, table, force)
        except LandingError as error:
            return str(error)

    # Much of the work is waiting for files to be put in place, so the tables are landed side by side.
    with ThreadPoolExecutor(len(tables)) as pool:
        failed = [error for error in pool.map(land, tables) if error]
    if failed:
        raise LandingError("; ".join(failed))
    return read_manifest(lake.spark, target)


def manifest_count_check(lake, counts: DataFrame | None = None) -> DataFrame:
    """Compare the manifest (rows read per table at its latest ingest date)
    with stored counts (default: a landing run) per (table, ingest_date)."""
    man = reduce(DataFrame.unionByName, [
        lake.raw(t).filter(F.col("ingest_date") == lake.raw(t).agg(F.max("ingest_date")).scalar())
        .groupBy("ingest_date").agg(F.count(F.lit(1)).alias("expected")).select(F.lit(t).alias("table_name"), "ingest_date", "expected")
        for t in VERSIONED_TABLES])
    if counts is None:
        counts = raw_extract_landing(lake)
    c = counts.select("table_name", "ingest_date", F.col("row_count").alias("actual"))
    j = man.join(c, ["table_name", "ingest_date"], "full")
    status = (F.when(F.col("actual").isNull(), "MISSING").when(F.col("expected").isNull(), "UNEXPECTED")
              .when(F.col("expected") == 0, "WARN_N0").when(F.col("expected") != F.col("actual"), "MISMATCH").otherwise("OK"))
    j = j.withColumn("status", status).filter(F.col("expected").isNotNull())
    bad = j.filter(F.col("status") != "OK").select(F.lit(1)).limit(1).exists()
    return j.select("table_name", "ingest_date", "expected", "actual", "status",
                    F.when(bad, "FAIL").otherwise("PASS").alias("overall"))


# Declared types of the purchase document export.
PURCHASE_DOC_TYPES = {
    "doc_id": "string", "doc_class": "string", "doc_ts": "timestamp_ntz", "supplier_id": "string",
    "supplier_name": "string", "payment_id": "string", "doc_total": "double", "status": "string",
    "ingest_date": "date",
}


def write_json_export(df: DataFrame, path: str) -> None:
    """One JSON object per row with every value as a JSON string (ISO dates
    and timestamps); nulls stay null."""
    cols = []
    for c, t in df.dtypes:
        if t.startswith("timestamp"):
            cols.append(F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(c))
        elif t.startswith(("double", "float", "decimal")):
            cols.append(F.col(c).cast("decimal(38,9)").cast("string").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    df.select(*cols).write.mode("overwrite").json(path)


def load_json_export(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Load a row-JSON export with declared types: blank strings become null,
    values that do not convert become null."""
    schema = ", ".join(f"`{c}` string" for c in types)
    raw = spark.read.schema(schema).json(path)
    out = []
    for c, t in types.items():
        v = F.when(F.btrim(F.col(c), F.lit(" \t\r\n")) == "", None).otherwise(F.col(c))
        out.append(v.alias(c) if t == "string" else v.try_cast(t).alias(c))
    return raw.select(*out)


def json_export_load(lake, path: str | None = None) -> DataFrame:
    """Export purchase_docs as row JSON and load it back with declared types."""
    from shelfwise.session import scratch_dir
    path = path or scratch_dir(lake.spark, "purchase-docs-json")
    write_json_export(lake.raw("purchase_docs"), path)
    return load_json_export(lake.spark, path, PURCHASE_DOC_TYPES)
