"""Benchmark decontamination: test items that stand inside documents, however long these are.

The share of an item's shingles that a document contains equals the chance
that the document contains the item's smallest shingle under a random hash
function. Items are therefore partitioned by size, each partition has enough
hash functions for its items, and a document is a candidate for an item when
it contains one of its smallest shingles. Exact containment decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm import words as w
from shelfwise.llm.columns import append_struct, free_name
from shelfwise.llm.near_duplicates import distinct_shingles

SHINGLE = 5
#: Hash functions for items of up to so many shingles; an item with 80 % of its shingles in a document is missed with a chance of 0.2 to that power.
PARTITIONS = ((16, 16), (128, 12), (1 << 62, 10))
#: Bytes of item text in one index. A larger benchmark has several, which each task loads one after the other.
BLOCK_BYTES = 16 << 20


class Items:
    """Shingles of a bounded block of items, and which of them are smallest under some hash function."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, percent: int):
        self.ids, self.percent = ids, percent
        parts, before = [], 0
        for data, cuts in w.slices(texts):
            keys, text_of = distinct_shingles(w.split(data, cuts, w.NOT_ALPHANUMERIC, w.LOWER), SHINGLE)
            parts.append((keys, text_of + before))
            before += len(cuts) - 1
        keys, item = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        self.sizes = np.bincount(item, minlength=len(ids))
        order = np.lexsort((keys, item))
        self.keys, self.bounds = keys[order], np.searchsorted(item[order], np.arange(len(ids) + 1))
        chosen = set()
        low = 0
        for most, functions in PARTITIONS:
            for i in np.flatnonzero((self.sizes > low) & (self.sizes <= most)):
                own = self.keys[self.bounds[i]:self.bounds[i + 1]]
                for k in range(functions):
                    chosen.add((int(own[w.mix(own ^ np.uint64(pow(5, 3 * k + 3, 1 << 64))).argmin()]), int(i)))
            low = most
        pairs = sorted(chosen)
        self.signs = np.array([p[0] for p in pairs], np.uint64)
        self.items = np.array([p[1] for p in pairs], np.int64)
        self.table = np.zeros(1 << 20, bool)
        self.table[self.signs >> np.uint64(44)] = True

    def find(self, data: np.ndarray, cuts: np.ndarray) -> Iterator[list[tuple[int, float]]]:
        """For each text, its items with the share of their shingles that it contains."""
        keys, bounds = w.shingles(w.split(data, cuts, w.NOT_ALPHANUMERIC, w.LOWER), SHINGLE)
        maybe = np.flatnonzero(self.table[keys >> np.uint64(44)])
        first = np.searchsorted(self.signs, keys[maybe], "left")
        many = np.searchsorted(self.signs, keys[maybe], "right") - first
        text_of = np.repeat(np.searchsorted(bounds, maybe, "right") - 1, many)
        at = np.repeat(first - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum()) if len(many) else first
        pairs = np.unique(np.stack((text_of, self.items[at])), axis=1) if len(at) else np.zeros((2, 0), np.int64)
        found: dict[int, list[tuple[int, float]]] = {}
        own, last = np.zeros(0, np.uint64), -1
        for text, item in pairs.T.tolist():
            if text != last:
                own, last = np.unique(keys[bounds[text]:bounds[text + 1]]), text
            wanted = self.keys[self.bounds[item]:self.bounds[item + 1]]
            place = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            common = int((own[place] == wanted).sum())
            if 100 * common >= self.percent * len(wanted):
                found.setdefault(text, []).append((item, common / len(wanted)))
        for text in range(len(cuts) - 1):
            yield found.get(text, [])

    def __call__(self, texts: pa.Array) -> list:
        rows = [r for data, cuts in w.slices(texts) for r in self.find(data, cuts)]
        return [pa.array([[int(self.ids[i]) for i, _ in r] for r in rows], pa.list_(pa.int64())),
                pa.array([max((c for _, c in r), default=0.0) for r in rows], pa.float64())]


def item_blocks(items: DataFrame, percent: int = 80) -> Iterator[Items]:
    """The benchmark in blocks of about BLOCK_BYTES of text, each small enough for every task."""
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow().sort_by("item_id")
        yield Items(rows["item_id"].to_numpy(), rows["text"], percent)


def find_leaks(documents: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """Documents that contain benchmark items: doc_id, item_ids, containment (the highest share).

    An item counts if the document has at least ``percent`` of its five-word
    shingles, in any place; words are runs of letters and digits, A-Z in lower
    case. Items of fewer than five words prove nothing inside a text, so they
    match only texts that consist of the same words. Items and documents
    without words or text match nothing; each row of a repeated document is reported.
    """
    name = free_name(documents.select("doc_id", "text"), "leak")
    return _searched(documents.select("doc_id", "text"), items, percent, name).where(F.size(f"{name}.item_ids") > 0).select("doc_id", f"{name}.*")


def _searched(documents: DataFrame, items: DataFrame, percent: int, name: str) -> DataFrame:
    """The documents with a struct column of the items found by all blocks together."""
    columns, found = documents.columns, []
    for block in item_blocks(items, percent):
        found.append(free_name(documents, name))
        documents = append_struct(documents, "text", found[-1], "item_ids array<bigint>, containment double", block)
    ids = F.array_distinct(F.flatten(F.array(*[F.col(f"{c}.item_ids") for c in found])))
    share = F.array_max(F.array(*[F.col(f"{c}.containment") for c in found]))
    return documents.select(*columns, F.struct(ids.alias("item_ids"), share.alias("containment")).alias(name))


def drop_contaminated(documents: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """The documents that contain no benchmark item, with their own columns."""
    name = free_name(documents, "leak")
    return _searched(documents, items, percent, name).where(F.size(f"{name}.item_ids") == 0).select(*documents.columns)
