"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from shelfwise.llm import near_duplicates as near
from shelfwise.llm.components import connected_components
from shelfwise.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups, super_min_hash
from shelfwise.llm.words import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None, size: int = 4) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1)))


def plain_components(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """For each id: size of its set, and the smallest id that links lead to."""
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and min(len(a), len(b)) * 100 >= 80 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def mutated(words: list[str], changes: int, chance: random.Random) -> str:
    words = list(words)
    for _ in range(changes):
        words[chance.randrange(len(words))] = f"new{chance.randrange(10**6)}"
    return " ".join(words)


def test_components_equal_all_pairs(spark, documents, odd_texts):
    chance = random.Random(5)
    made = []
    for group in range(30):
        base = [f"t{chance.randrange(3000)}" for _ in range(chance.randrange(5, 300))]
        made += [mutated(base, chance.randrange(0, 1 + len(base) // 25), chance) for _ in range(6)]
    rows = [(10_000 + i, t) for i, t in enumerate(made)]
    rows += [(r["doc_id"] + 20_000, r["text"]) for r in documents.collect()]
    rows += [(r["doc_id"], r["text"]) for r in odd_texts.where("doc_id is not null").distinct().collect()]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain_components(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


@pytest.mark.parametrize("tile", [4, 25])
def test_groups_larger_than_a_tile_lose_no_link(spark, monkeypatch, tile):
    """Made-up texts that drift away from their start, so that a group's far ends are linked only through others."""
    monkeypatch.setattr(near, "TILE_TEXTS", tile)
    chance = random.Random(tile)
    made = []
    for _ in range(4):
        words = [f"t{chance.randrange(3000)}" for _ in range(120)]
        for _ in range(60):
            words = mutated(words, chance.randrange(1, 9), chance).split(" ")
            made.append(" ".join(words))
    rows = list(enumerate(made))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain_components(rows)


def test_one_document_of_each_group_stays(spark, odd_texts):
    clashing = odd_texts.selectExpr("*", "'mine' as row_key", "1 as Size")
    kept = keep_one_of_each_group(clashing)
    ids = sorted((r["doc_id"] or 0) for r in kept.collect())
    assert kept.columns == clashing.columns
    assert ids == [0, 1, 4, 5, 6, 7, 9, 10, 11, 12, 14, 16, 17]
    assert keep_one_of_each_group(odd_texts.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    shared, own = np.arange(900, dtype=np.uint64), np.arange(100, dtype=np.uint64)
    keys = mix(np.concatenate((shared, own + np.uint64(10_000), shared, own + np.uint64(20_000))))
    a, b = super_min_hash(keys, np.repeat([0, 1], 1000), 2, 512)
    assert abs((a == b).mean() - 900 / 1100) < 0.06


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501), (501, 500), (7, 7)], "a bigint, b bigint")
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 201)} | {500: 500, 501: 500}


def test_one_of_near_copies_stays_whatever_their_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text + " end"), (None, text.replace("w", "v")), (None, text.replace("w", "v") + " end"), (2, "other words " * 9), (2, "words of its own " * 9)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows + rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0) for r in kept) == [0, 1, 2, 2]
