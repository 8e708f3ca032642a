"""Operators against brute-force versions on rows the tests build."""

from __future__ import annotations

import random

from pyspark.sql import Window, functions as F

from shelfwise.operators import latest_by, page, running_total, top_n


def test_running_total_equals_single_task_window(spark):
    rnd = random.Random(7)
    # Made-up values with many ties, zeros and one dominant group.
    rows = [(f"g{rnd.randint(0, 2)}" if i % 3 else "hot", f"p{i:04d}", float(rnd.choice([0, 1, 1, 2, 5, 100])))
            for i in range(600)]
    df = spark.createDataFrame(rows, "g string, p string, v double").withColumn("v", F.col("v").cast("decimal(18,2)"))
    got = running_total(df, "v", [F.col("v").desc(), F.col("p").asc()], partition=["g"], rank_col="rk",
                        cum_col="cum", total_col="tot", ranges=7)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("p"))
    want = df.select("g", "p", F.row_number().over(w).alias("rk"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                     F.sum("v").over(Window.partitionBy("g")).alias("tot"))
    a = {(r.g, r.p): (r.rk, r.cum, r.tot) for r in got.collect()}
    b = {(r.g, r.p): (r.rk, r.cum, r.tot) for r in want.collect()}
    assert a == b


def test_running_total_of_wide_rows_without_shuffle_reuse(spark):
    df = spark.range(200_000).select("id", F.md5(F.col("id").cast("string")).alias("name"), F.rand(3).alias("other"),
                                     F.pmod(F.xxhash64("id"), F.lit(5000)).cast("decimal(18,2)").alias("v")).repartition(8)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        out = running_total(df, "v", [F.col("v").desc(), F.col("id")]).select("id", "v", "rank", "name")
        assert out.agg(F.count_distinct("rank"), F.max("rank"), F.min("rank")).first()[:] == (200_000, 200_000, 1)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_running_total_global_has_no_single_partition_exchange(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("p"), (F.col("id") % 17).cast("decimal(18,2)").alias("v"))
    out = running_total(df, "v", [F.col("v").desc(), F.col("p")])
    lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
    # Only the per-range totals (one row per range) meet in one task.
    for i, ln in enumerate(lines):
        if "Exchange SinglePartition" in ln:
            assert "HashAggregate(keys=[_range" in lines[i + 1]
    assert out.agg(F.max("rank")).first()[0] == 1000


def test_latest_by_keeps_latest_and_collapses_repeats(spark):
    rows = [("a", 1, 10.0), ("a", 2, 5.0), ("a", 2, 5.0), ("b", 1, None), ("b", 1, 3.0), ("c", None, 1.0)]
    df = spark.createDataFrame(rows, "k string, v int, t double")
    got = {r.k: (r.v, r.t) for r in latest_by(df, ["k"], ["v", "t"]).collect()}
    assert got == {"a": (2, 5.0), "b": (1, 3.0), "c": (None, 1.0)}
    first = {r.k: (r.v, r.t) for r in latest_by(df, ["k"], ["v", "t"], pick="min").collect()}
    assert first["a"] == (1, 10.0) and first["b"] == (1, None)


def test_top_n_and_page_follow_the_order(spark):
    df = spark.createDataFrame([(f"p{i}", float(i % 5)) for i in range(23)], "p string, v double")
    order = [F.col("v").desc(), F.col("p")]
    brute = [r.p for r in df.orderBy(*order).collect()]
    assert [r.p for r in top_n(df, 4, order).orderBy("rank").collect()] == brute[:4]
    pg = page(df, order, 2, 5, position_col="pos").orderBy("pos").collect()
    assert [r.p for r in pg] == brute[10:15]
    assert {r.total for r in pg} == {23} and [r.pos for r in pg] == list(range(11, 16))
