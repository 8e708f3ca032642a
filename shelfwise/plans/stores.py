"""The nightly job for several stores, each with tables of its own."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.plans.lake import Lake
from shelfwise.plans.quality import QualityGateError
from shelfwise.plans.rebuild import STATS_SCHEMA, nightly_rebuild
from shelfwise.session import scratch_dir


def rebuild_stores(stores: dict[str, Lake], out: str | None = None, at_once: int = 4) -> DataFrame:
    """Rebuild every store from its own raw tables into ``out/<store>``; one
    row per store and written table, as the nightly job returns them.

    A store that lacks a raw table or fails a quality gate gets one row with
    status 'failed', and the others go on. Stores share no table, so equal ids
    never meet and a store can be rebuilt again alone. A few stores run at a
    time, since much of a store's job is waiting for its files to be put in place.
    """
    spark = next(iter(stores.values())).spark
    out = out or scratch_dir(spark, "stores")

    def rebuild(store: str) -> list[tuple]:
        try:
            built = nightly_rebuild(stores[store], f"{out}/store={store}").collect()  # one row for each table
            return [(store, r.table_name, r.layer, r.row_count, r.max_date, r.status) for r in built]
        except (AnalysisException, QualityGateError):
            return [(store, "nightly_rebuild", "job", 0, None, "failed")]

    with ThreadPoolExecutor(at_once) as pool:
        rows = [row for done in pool.map(rebuild, stores) for row in done]
    return spark.createDataFrame(rows, f"store string, {STATS_SCHEMA}").select("store", *[F.col(c.split()[0]) for c in STATS_SCHEMA.split(", ")])
