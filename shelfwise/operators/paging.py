"""Top-N and page slices.

Both keep the order explicit and total (a unique key last) so a page is
stable between calls. Spark plans ``orderBy().limit()`` as a per-task top-k
followed by one merge (TakeOrderedAndProject), never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank",
          partition: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in ``order`` (per ``partition``), numbered from 1."""
    if not partition:
        top = df.orderBy(*order).limit(n)
        # The limited set holds at most n rows: ranking it is one small task.
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)


def page(df: DataFrame, order: Sequence[Column], page_no: int, page_size: int,
         position_col: str | None = None, total_col: str | None = "total") -> DataFrame:
    """Rows ``page_no * page_size + 1 ... + page_size`` in ``order`` (page from 0),
    with the count of all rows as ``total_col``."""
    end = (page_no + 1) * page_size
    out = df
    if total_col:
        out = df.withColumn(total_col, df.select(F.count(F.lit(1))).scalar())
    head = out.orderBy(*order).limit(end)
    w = Window.orderBy(*order)
    head = head.withColumn("_pos", F.row_number().over(w))
    head = head.filter(F.col("_pos") > page_no * page_size)
    if position_col:
        head = head.withColumnRenamed("_pos", position_col).withColumn(position_col, F.col(position_col).cast("int"))
    else:
        head = head.drop("_pos")
    return head
