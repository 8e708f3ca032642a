"""Perishable lot ledger: fold lot movement requests into balances.

A lot opens with the quantity received. A request that the log holds twice
counts once. Idempotency is settled with Spark aggregates: per (tenant,
idempotency key) the first request wins, later ones with the same fingerprint
are replays and those with another fingerprint are conflicts; a request
without a key stands for itself. Zero deltas are rejected up front. What
remains is an ordered fold per lot -- a request is rejected when it would
drive the balance below zero, which changes every later balance -- so the
requests are repartitioned by lot, sorted within each partition, and folded by
one pandas function per partition (a lot's requests are contiguous; the running
balance is carried across Arrow batches).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.functions import clean_code
from shelfwise.plans.params import as_date
from shelfwise.session import scratch_dir, stored

FOLD_SCHEMA = "request_id long, lot_id string, accepted boolean, reason string, balance_milli long, step long"
REQUEST = ["tenant", "lot_id", "movement_type", "quantity_delta", "idempotency_key", "request_fingerprint"]


def _fold_partition(batches):
    """Fold sorted requests lot by lot; quantities in thousandths. A receipt repeats the opening."""
    lot, balance, step = None, 0, 0
    for pdf in batches:
        out = []
        for rid, lid, kind, delta, opening in zip(pdf["request_id"], pdf["lot_id"], pdf["movement_type"],
                                                  pdf["delta_milli"], pdf["opening_milli"]):
            if lid != lot:
                lot, balance, step = lid, int(opening), 0
            step += 1
            new = balance if kind == "receipt" else int(delta) if kind == "correction" else balance + int(delta)
            accepted = new >= 0
            balance = new if accepted else balance
            out.append((rid, lid, accepted, None if accepted else "negative_balance", balance, step))
        yield pd.DataFrame(out, columns=["request_id", "lot_id", "accepted", "reason", "balance_milli", "step"])


def _milli(quantity: str) -> Column:
    return (F.coalesce(quantity, F.lit(0)) * 1000).cast("long")


def classify_requests(lake) -> DataFrame:
    """Every request with its outcome: applied, replay or a violation
    ('key_conflict', 'zero_delta', 'negative_balance'); step counts a lot's
    applied and rejected movements in order."""
    log = lake.raw("lot_requests").select("created_at", "request_id", *REQUEST).distinct()
    request = F.struct("created_at", "request_id", *REQUEST)
    keyed = log.filter(F.col("idempotency_key").isNotNull()).withColumn("tenant", F.coalesce("tenant", F.lit("")))
    first = keyed.groupBy("tenant", "idempotency_key").agg(F.min(request).alias("_f"))
    keyed = keyed.join(first, ["tenant", "idempotency_key"])
    same = F.col("request_fingerprint").eqNullSafe(F.col("_f.request_fingerprint"))
    repeated = F.when(~request.eqNullSafe(F.col("_f")), F.when(same, "replay").otherwise("key_conflict"))
    own = log.filter(F.col("idempotency_key").isNull()).withColumn("pre", F.lit(None).cast("string"))
    r = keyed.withColumn("pre", repeated).drop("_f").unionByName(own)
    r = r.withColumn("pre", F.coalesce("pre", F.when(F.coalesce("quantity_delta", F.lit(0)) == 0, "zero_delta")))
    opening = lake.raw("lots").select("lot_id", _milli("received_quantity").alias("opening_milli"))
    live = (r.filter(F.col("pre").isNull()).join(opening, "lot_id", "left")
            .select("request_id", "lot_id", "movement_type", "created_at", _milli("quantity_delta").alias("delta_milli"),
                    F.coalesce("opening_milli", F.lit(0)).alias("opening_milli")))
    folded = (live.repartition("lot_id").sortWithinPartitions("lot_id", "created_at", "request_id", "movement_type", "delta_milli")
              .mapInPandas(_fold_partition, FOLD_SCHEMA))
    decided = r.filter(F.col("pre").isNotNull()).select(
        "request_id", "lot_id", F.lit(False).alias("accepted"), F.col("pre").alias("reason"),
        F.lit(None).cast("long").alias("balance_milli"), F.lit(None).cast("long").alias("step"))
    return folded.unionByName(decided)


def violations(outcomes: DataFrame) -> DataFrame:
    """Rejected requests with their reason."""
    return outcomes.filter(F.col("reason").isNotNull() & (F.col("reason") != "replay")).select("request_id", "lot_id", "reason")


def lot_balances(lake, outcomes: DataFrame) -> DataFrame:
    """Remaining quantity, applied and rejected requests and status of every lot, from the requests' outcomes."""
    per = outcomes.groupBy("lot_id").agg(
        F.max_by("balance_milli", "step").alias("_b"), F.count(F.when(F.col("accepted"), 1)).alias("applied"),
        F.count(F.when(~F.col("accepted") & (F.col("reason") != "replay"), 1)).alias("rejected"))
    lots = lake.raw("lots").select("lot_id", "tenant", _milli("received_quantity").alias("_opening"))
    remaining = (F.coalesce("_b", "_opening").cast("decimal(20,0)") / 1000).cast("decimal(14,3)")
    return lots.join(per, "lot_id", "left").select(
        "lot_id", "tenant", remaining.alias("remaining"), F.coalesce("applied", F.lit(0)).alias("applied"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"), F.when(remaining > 0, "active").otherwise("depleted").alias("status"))


def lot_ledger_fold(lake, out: str | None = None) -> DataFrame:
    """Balance of every lot. The rejected requests are written to ``out``
    (default: a new folder beside the checkpoints) with their reason, for
    those who correct the log."""
    outcomes = stored(classify_requests(lake), "lot-requests")
    violations(outcomes).write.mode("overwrite").parquet(out or scratch_dir(lake.spark, "lot-violations"))
    return lot_balances(lake, outcomes)


def _lots(lake) -> DataFrame:
    fold = lot_balances(lake, classify_requests(lake))
    lots = lake.raw("lots").select("lot_id", clean_code("product_id").alias("product_id"), "lot_code", "expires_on")
    return lots.join(fold, "lot_id")


def expiry_alerts(lake, n: int = 30, product_id: str | None = None) -> DataFrame:
    """Non-empty lots expiring within ``n`` days of as_of, with days left."""
    l = _lots(lake).filter((F.col("remaining") > 0) & (F.col("expires_on") >= lake.as_of_col)
                           & (F.col("expires_on") <= F.date_add(lake.as_of_col, n)))
    if product_id:
        l = l.filter(F.col("product_id") == product_id.strip(" \t\r\n"))
    return l.select("lot_id", "product_id", "lot_code", "expires_on",
                    F.datediff("expires_on", lake.as_of_col).cast("int").alias("days_left"), "remaining")


def lot_list(lake, tenant: str | None = None, product_id: str | None = None, expires_before=None,
             status: str = "all") -> DataFrame:
    """Lots of a tenant (default: the tenant with most lots) with remaining
    quantity, filtered and ordered by expiry."""
    lots = _lots(lake)
    default = (lake.raw("lots").groupBy("tenant").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), "tenant").select("tenant").limit(1).scalar())
    l = lots.filter(F.col("tenant") == (F.lit(tenant) if tenant else default))
    if product_id:
        l = l.filter(F.col("product_id") == product_id.strip(" \t\r\n"))
    if expires_before is not None:
        l = l.filter(F.col("expires_on") <= as_date(expires_before))
    if status != "all":
        l = l.filter(F.col("status") == status)
    from shelfwise.operators import running_total
    # One tenant may hold most lots: positions come from range-partitioned ranks.
    ranked = running_total(l.withColumn("_one", F.lit(1)), "_one",
                           [F.col("expires_on").asc_nulls_last(), F.col("lot_id").asc()], partition=["tenant"],
                           rank_col="position", cum_col="_c")
    return ranked.select("position", "lot_id", "product_id", "lot_code", "expires_on", "remaining", "status")
