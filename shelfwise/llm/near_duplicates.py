"""Near-duplicate texts: SuperMinHash signatures, banding, exact verification, union-find grouping.

SuperMinHash gives each shingle one random permutation of the signature's
slots and a rank that grows along it. A slot keeps its smallest rank, so the
slots of a text are negatively correlated and estimate similarity with less
variance than independent hashes; and once every slot has a rank below the
current step, further steps cannot change anything and are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.llm import words as w
from shelfwise.llm.columns import append_struct, free_name, written
from shelfwise.llm.components import connected_components

#: 25 bands of 4 slots: two texts of similarity 0.8 share no band once in 500,000 times.
BANDS, ROWS = 25, 4
#: Texts, and bytes of text, that one task compares with each other at a time.
TILE_TEXTS, TILE_BYTES = 800, 8 << 20
#: One text in so many times the number of tiles is compared with its whole group.
GUIDES = 25
_COLUMNS = 4096


def distinct_shingles(texts: w.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of each text, and the text of each."""
    keys, bounds = w.shingles(texts, size)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    own = keys ^ w.mix(text_of.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    new = np.ones(len(keys), bool)
    new[order[1:]] = own[order][1:] != own[order][:-1]
    return keys[new], text_of[new]


def super_min_hash(keys: np.ndarray, text_of: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """Signatures of all texts, one row each: step and random rank of the smallest element in each slot."""
    signature = np.full(texts * slots, np.iinfo(np.uint64).max, np.uint64)
    order = None
    for step in range(slots):
        draw = w.mix(keys + np.uint64(0x9E3779B97F4A7C15 * (step + 1) % (1 << 64)))
        pick = step + ((draw >> np.uint64(32)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        slot = pick
        if step:
            rows = np.arange(len(keys))
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint16), (len(keys), 1))
                order[rows, first[alive]] = 0
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        rank = np.uint64(step << 32) | (draw & np.uint64(0xFFFFFFFF))
        np.minimum.at(signature, text_of * slots + slot, rank)
        open_texts = signature.reshape(texts, slots).max(1) >= np.uint64((step + 1) << 32)
        alive = open_texts[text_of]
        if not alive.any():
            break
        if order is not None:
            order = order[alive]
        first = pick
        keys, text_of = keys[alive], text_of[alive]
    return signature.reshape(texts, slots)


def _fingerprint(size: int):
    """Per text: number of different shingles, a hash of their set (null without any), band hashes."""
    odd = np.array([pow(3, 2 * k + 1, 1 << 64) for k in range(ROWS)], np.uint64)

    def compute(texts: pa.Array) -> list:
        counts, sets, bands = [], [], []
        for data, cuts in w.slices(texts):
            found = w.split(data, cuts, w.WHITE_SPACE, w.LOWER)
            keys, text_of = distinct_shingles(found, size)
            n = np.bincount(text_of, minlength=len(cuts) - 1)
            total = np.zeros(len(n), np.uint64)
            np.add.at(total, text_of, w.mix(keys ^ np.uint64(0x5851F42D4C957F2D)))
            signature = super_min_hash(keys, text_of, len(n), BANDS * ROWS).reshape(len(n), BANDS, ROWS)
            counts.append(n)
            sets.append(w.mix(total + n.astype(np.uint64)).view(np.int64))
            bands.append(w.mix((signature * odd).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
        n = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        flat = pa.array(np.concatenate(bands).ravel() if bands else np.zeros(0, np.int64))
        ends = pa.array(np.arange(len(n) + 1, dtype=np.int32) * BANDS)
        return [pa.array(n), pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64), mask=n == 0),
                pa.ListArray.from_arrays(ends, flat)]

    return compute


def _compare(size: int, percent: int):
    """Of one tile's texts: links from each to the smallest text that it is connected with."""
    def run(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        parts, before = [], 0
        for data, cuts in w.slices(table["text"]):
            keys, text_of = distinct_shingles(w.split(data, cuts, w.WHITE_SPACE, w.LOWER), size)
            parts.append((keys, text_of + before))
            before += len(cuts) - 1
        keys, text_of = (np.concatenate(x) for x in zip(*parts, strict=True))
        sizes = np.bincount(text_of, minlength=len(ids))
        _, column, count = np.unique(keys, return_inverse=True, return_counts=True)
        shared = count[column] > 1
        column, text_of = np.unique(column[shared], return_inverse=True)[1], text_of[shared]
        common = np.zeros((len(ids), len(ids)), np.float32)
        order = np.argsort(column, kind="stable")
        column, text_of = column[order], text_of[order]
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
            here = slice(*np.searchsorted(column, (low, low + _COLUMNS)))
            has = np.zeros((len(ids), min(_COLUMNS, int(column[-1]) + 1 - low)), np.float32)
            has[text_of[here], column[here] - low] = 1
            common += has @ has.T
        union = sizes[:, None] + sizes[None, :] - common
        linked = (100 * common.astype(np.int64) >= percent * union.astype(np.int64)) & (sizes[:, None] > 0)
        np.fill_diagonal(linked, True)
        root = ids
        while True:
            lower = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1)
            if (lower == root).all():
                break
            root = lower
        moved = root != ids
        return pa.table({"a": ids[moved], "b": root[moved]})

    return run


def _tiles() -> Column:
    """Number of tiles for the texts of an aggregation with the column size."""
    return F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum("size") / TILE_BYTES, F.lit(1)))


def _still_apart(near: DataFrame, linked: DataFrame) -> DataFrame:
    """Candidates whose links may cross tiles unseen, with the pairs of tiles (cells) where they must meet.

    In a group of several tiles, texts of its largest component need no more
    comparisons with each other, but all others do, with everyone. Guides have
    met their whole group already.
    """
    part = F.coalesce("part", "set_id")
    rows = (near.where("tiles > 1").drop("tiles").join(linked.toDF("set_id", "part"), "set_id", "left").withColumn("part", part))
    largest = (rows.groupBy("root", "part").count().groupBy("root")
               .agg(F.max(F.struct("count", "part")).alias("top"), F.count("*").alias("parts"))
               .where("parts > 1").select("root", F.col("top.part").alias("largest")))
    rows = rows.where("not guide").join(largest, "root").withColumn("inside", F.col("part") == F.col("largest"))
    sides = rows.groupBy("root", "inside").agg(_tiles().alias("tiles"))
    sides = (sides.groupBy("root").agg(F.coalesce(F.max(F.when(F.col("inside"), F.col("tiles"))), F.lit(1)).alias("inner"),
                                       F.max(F.when(~F.col("inside"), F.col("tiles"))).alias("outer")).where("outer is not null"))
    own = F.xxhash64("set_id")
    mine = F.when(F.col("inside"), F.pmod(own, F.col("inner"))).otherwise(F.col("inner") + F.pmod(own, F.col("outer")))
    first = F.when(F.col("inside"), F.col("inner")).otherwise(F.lit(0))
    others = F.filter(F.sequence(first, F.col("inner") + F.col("outer") - 1), lambda t: t != F.col("mine"))
    pairs = F.transform(others, lambda t: F.least("mine", t) * (F.col("inner") + F.col("outer")) + F.greatest("mine", t))
    return rows.join(sides, "root").withColumn("mine", mine).select("root", "set_id", pairs.alias("cells"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, row_key (a hash of id and
    text) and group_key (the same for linked texts, null without a link).

    Two texts are linked if their sets of ``shingle_words``-word shingles (A-Z
    in lower case; a shorter text is one shingle) have a Jaccard similarity of
    ``percent`` or more. ``component_id`` is the smallest doc_id that links
    reach; ``kept`` marks the document that has it. Empty and null texts link
    with nothing. Repeated rows are equal texts and share a component; a null
    doc_id is ignored unless the whole component has none.

    Texts with equal sets collapse first, however many there are. The rest meet
    in the bands of their signatures, and only texts whose bands connect them
    are compared: on their full sets, in tiles of bounded size. A few texts of
    each group visit all its tiles and tie them together. Only texts that this
    leaves outside the group's largest component meet the other tiles too, so
    the work for a group of near copies grows with the group, not its square.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    marks = written(append_struct(keyed, "text", "mark", "n_shingles bigint, set_id bigint, bands array<bigint>",
                                  _fingerprint(shingle_words))
                    .select("doc_id", "row_key", F.length("text").alias("size"), "mark.*"), "fingerprints")
    sets = written(marks.where("set_id is not null").groupBy("set_id")
                   .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.max("size").alias("size"),
                        F.count("*").alias("copies"), F.first("bands").alias("bands")), "shingle_sets")

    placed = sets.select("set_id", F.explode("bands").alias("band"))
    meeting = placed.groupBy("band").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last")).where("pivot <> last")
    candidates = connected_components(placed.join(meeting, "band").where("set_id <> pivot").select("set_id", "pivot"))

    near = candidates.join(sets.select(F.col("set_id").alias("node"), "row_key", "size"), "node")
    tiles = near.groupBy("root").agg(_tiles().alias("tiles"))
    guide = F.pmod(F.xxhash64("set_id", F.lit("guide")), GUIDES * F.col("tiles")) == 0
    near = written(near.withColumnRenamed("node", "set_id").join(tiles, "root").withColumn("guide", guide), "candidates")
    mine = F.pmod(F.xxhash64("set_id"), F.col("tiles"))
    dealt = near.select("root", "set_id", F.when(F.col("guide"), F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(mine)).alias("cells"))
    texts = written(keyed.select("row_key", "text").join(near.select("row_key", "set_id").hint("shuffle_hash"), "row_key")
                    .dropDuplicates(["set_id"]).select("set_id", "text"), "candidate_texts")

    def links(dealt: DataFrame) -> DataFrame:
        return (texts.join(dealt, "set_id").select("root", F.explode("cells").alias("cell"), "set_id", "text")
                .groupBy("root", "cell").applyInArrow(_compare(shingle_words, percent), "a bigint, b bigint"))

    linked = connected_components(links(dealt))
    apart = written(_still_apart(near, linked), "still_apart")
    if not apart.isEmpty():
        linked = connected_components(linked.toDF("a", "b").unionAll(links(apart)))
    members = sets.select("set_id", "doc_id", "copies").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
    joined = members.where("root is not null")
    smallest = joined.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = (joined.join(smallest, "root").select("set_id", "component_id", F.col("root").alias("group_key"))
              .unionAll(members.where("root is null and copies > 1").select("set_id", F.col("doc_id").alias("component_id"), F.col("set_id").alias("group_key"))))
    component = F.coalesce("component_id", "doc_id")
    return (marks.drop("bands", "size").join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), "row_key", "group_key"))


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """The documents without near duplicates, with their own columns: one row of each component stays.

    It is the one with the smallest doc_id; of several such rows, or if all lack
    an id, one by a hash of id and text. Rows that repeat id and text exactly
    are copies too, unless they have no text.
    """
    key = free_name(documents, "row_key")
    grouped = near_duplicate_groups(documents, shingle_words).where("group_key is not null")
    order = F.struct(~F.col("kept"), "row_key")
    stays = grouped.groupBy("group_key").agg(F.min(order)["row_key"].alias("row_key")).select(F.col("row_key").alias(key))
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "text"))
    rest = keyed.join(grouped.select(F.col("row_key").alias(key)), key, "left_anti")
    once = keyed.join(stays, key, "left_semi").dropDuplicates([key])
    return rest.unionAll(once).select(*documents.columns)
