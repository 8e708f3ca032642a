"""Latest row per key as an aggregate.

``ROW_NUMBER() OVER (PARTITION BY key ORDER BY ...) = 1`` shuffles every row
and ranks whole groups in one task. The largest struct of a key is an ordinary
aggregate with a partial step in every map task, so repeated versions -- and
a key holding a third of the rows -- are collapsed before the shuffle. (Its
buffer is not fixed-width, so Spark runs it as a sort-based aggregate.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              pick: str = "max") -> DataFrame:
    """Keep one row per ``keys``: the one with the largest ``order`` tuple
    (``pick="min"``: the smallest).

    Ties on ``order`` are broken by the remaining columns, so the choice is
    deterministic and exact repeats of a row collapse into one.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    # The order first, then the remaining columns that Spark can order: the largest such struct is the row itself,
    # so no column travels twice.
    named = [o for o in order if isinstance(o, str) and o in rest]
    first = [F.col(o) if o in named else (F.col(o) if isinstance(o, str) else o).alias(f"_o{i}")
             for i, o in enumerate(order)]
    unordered = [c for c, t in df.dtypes if c in rest and t.startswith("map")]
    row = F.struct(*first, *[F.col(c) for c in rest if c not in named and c not in unordered])
    if unordered:
        value = F.struct(*[F.col(c) for c in rest])
        agg = F.max_by(value, row) if pick == "max" else F.min_by(value, row)
    else:
        agg = F.max(row) if pick == "max" else F.min(row)
    return (df.groupBy(*keys).agg(agg.alias("_row"))
            .select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest]))
