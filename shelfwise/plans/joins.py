"""Join helpers for keys that may be null.

Marts keep a null warehouse as its own group, so joins on such keys use
null-safe equality; Spark still plans them as hash or sort-merge equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F


def join_ns(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality; key columns appear once
    (coalesced from both sides for outer joins)."""
    lk = left.select(*[F.col(c).alias(c) for c in left.columns])
    ra = {k: f"_r_{k}" for k in keys}
    rk = right.select(*[F.col(c).alias(ra.get(c, c)) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [lk[k].eqNullSafe(rk[ra[k]]) for k in keys])
    joined = lk.join(rk, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    out_keys = [F.coalesce(lk[k], rk[ra[k]]).alias(k) if how in ("full", "outer", "full_outer", "right")
                else lk[k].alias(k) for k in keys]
    others = [lk[c] for c in left.columns if c not in keys] + \
             [rk[c] for c in rk.columns if c not in ra.values()]
    return joined.select(*out_keys, *others)
