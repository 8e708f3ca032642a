"""Running total and rank over a global order, computed in parallel.

A window ``ORDER BY`` without ``PARTITION BY`` moves every row into one task.
Here the rows are range-partitioned on the order, each range is summed, the
per-range totals (one row per range) are turned into offsets, and the running
total inside each range is a window partitioned by range plus its offset. The
ranges come from a sample, and two readers of the same frame could sample
differently, so the ranged rows are checkpointed before both branches read
them. The result equals the single-task window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfwise.session import checkpoint_dir


def running_total(df: DataFrame, value: str, order: Sequence[Column],
                  partition: Sequence[str] = (), rank_col: str = "rank",
                  cum_col: str = "cum", total_col: str | None = None,
                  ranges: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1, 2, ... in ``order``) and ``cum_col`` (sum of
    ``value`` over rows ranked at or before this one) within ``partition``.

    ``order`` must be a total order (end it with a unique key). ``value``
    should be an exact (decimal) type so the sums do not depend on the order
    in which partial sums meet. ``total_col`` adds the partition total.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = [F.col(p) for p in partition]
    ranged = (df.repartitionByRange(n, *[p.asc() for p in part], *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    keys = list(partition) + ["_range"]
    per_range = ranged.groupBy(*keys).agg(F.sum(value).alias("_rsum"), F.count(F.lit(1)).alias("_rcnt"))
    prior = Window.partitionBy(*part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *keys,
        F.coalesce(F.sum("_rsum").over(prior), F.lit(0).cast(per_range.schema["_rsum"].dataType)).alias("_off_sum"),
        F.coalesce(F.sum("_rcnt").over(prior), F.lit(0)).alias("_off_cnt"),
        *([F.sum("_rsum").over(Window.partitionBy(*part)).alias(total_col)] if total_col else []),
    )
    inner = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    out = (ranged.join(F.broadcast(offsets), keys)
           .withColumn(rank_col, (F.row_number().over(inner) + F.col("_off_cnt")).cast("int"))
           .withColumn(cum_col, F.sum(value).over(inner.rowsBetween(Window.unboundedPreceding, 0))
                       + F.col("_off_sum")))
    return out.drop("_range", "_off_sum", "_off_cnt")
