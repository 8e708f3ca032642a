"""App action log: idempotent first-write-wins log, payload parsing and the
monthly partition layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfwise.operators import latest_by, page
from shelfwise.plans.params import as_date
from shelfwise.plans.rebuild import read_table, write_table
from shelfwise.session import scratch_dir

PAYLOAD_SCHEMA = "product_id string, qty bigint, reason string"


def first_writes(lake) -> DataFrame:
    """One row per (tenant, idempotency key): the earliest write, ties to
    the smallest action id; client retries vanish."""
    a = lake.raw("app_actions")
    return latest_by(a, ["tenant", "idempotency_key"], ["created_at", "action_id"], pick="min")


def action_log_first_write(lake, user_id: str | None = None, t0=None, t1=None, page_no: int = 0,
                           page_size: int = 50) -> DataFrame:
    """Deduplicated actions of a user (or all) in [t0, t1), newest first,
    paged (default window: the 90 days ending as_of)."""
    hi = as_date(t1, F.date_add(lake.as_of_col, 1)).cast("timestamp_ntz")
    lo = as_date(t0, F.date_sub(lake.as_of_col, 89)).cast("timestamp_ntz")
    a = first_writes(lake).filter((F.col("created_at") >= lo) & (F.col("created_at") < hi))
    if user_id:
        a = a.filter(F.col("user_id") == user_id)
    out = page(a, [F.col("created_at").desc(), F.col("action_id").desc()], page_no, page_size)
    return out.select("action_id", "tenant", "user_id", "action_type", "product_id", "created_at", "total")


def action_payload_items(lake) -> DataFrame:
    """Requested quantity per (action type, product) from parsable payloads;
    unparsable payloads counted per action type with a null product."""
    a = first_writes(lake).withColumn("_p", F.from_json("payload", PAYLOAD_SCHEMA))
    pid = F.col("_p.product_id")
    return a.groupBy("action_type", pid.alias("product_id")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.when(pid.isNotNull(), F.sum("_p.qty")).alias("qty"))


def write_action_log(lake, path: str) -> DataFrame:
    """The action log as it came, retries included, written with one partition for each month of created_at."""
    log = lake.raw("app_actions").withColumn("month", F.trunc(F.to_date("created_at"), "month"))
    write_table(log, path, "month")
    return read_table(lake.spark, path, log)


def action_log_monthly_layout(lake, out: str | None = None) -> DataFrame:
    """Rows and time span of each month of the log, as written under ``out``
    (default: a new folder beside the checkpoints)."""
    log = write_action_log(lake, out or scratch_dir(lake.spark, "action-log"))
    return log.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"), F.min("created_at").alias("first_at"),
                                    F.max("created_at").alias("last_at"))
