"""Resharding: every row placed once, near equal shards, as few bytes moved as possible."""

from __future__ import annotations

import itertools
import random
import zlib

from shelfwise.llm.resharding import cheapest_moves, reshard, write_changed_shards


def test_flow_is_cheapest():
    chance = random.Random(4)
    for _ in range(60):
        sizes = [chance.randrange(0, 5) for _ in range(chance.randrange(1, 4))]
        capacities = [0] * chance.randrange(1, 4)
        for _ in range(sum(sizes)):
            capacities[chance.randrange(len(capacities))] += 1
        units = [i for i, n in enumerate(sizes) for _ in range(n)]
        places = [j for j, n in enumerate(capacities) for _ in range(n)]
        best = min((sum(i != j for i, j in zip(units, p, strict=True)) for p in set(itertools.permutations(places))), default=0) if len(units) < 8 else None
        moves = cheapest_moves(sizes, capacities)
        assert [sum(v for (i, _), v in moves.items() if i == k) for k in range(len(sizes))] == sizes
        assert all(sum(v for (_, j), v in moves.items() if j == k) <= n for k, n in enumerate(capacities))
        if best is not None:
            assert sum(v for (i, j), v in moves.items() if i != j) == best


def test_shards_are_near_equal_and_gapless(spark, documents, odd_texts):
    short = odd_texts.where("doc_id is null or doc_id not in (12, 13, 17)")
    many = spark.range(4000).selectExpr("id + 50000 as doc_id", "repeat(concat('text ', id, ' '), 40) as text")
    rows = documents.select("doc_id", "text").unionAll(short).unionAll(many)
    texts = {(r["doc_id"], zlib.crc32((r["text"] or "").encode())): len((r["text"] or "").encode()) + 1 for r in rows.collect()}
    got = reshard(rows, 12, 16).toPandas()
    assert len(got) == rows.count()
    for doc_id, size, crc in got[["doc_id", "size", "text_crc32"]].itertuples(index=False):
        assert texts[None if doc_id != doc_id else int(doc_id), crc] == size
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert (got.groupby("text_crc32")["shard"].nunique() == 1).all()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() <= 1.1 * sizes.mean()
    moved = got.loc[got["old_shard"] != got["shard"], "size"].sum()
    assert moved <= 0.3 * got["size"].sum()


def test_one_text_that_fills_shards_is_spread(spark):
    rows = spark.range(30_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'the same text everywhere', concat('text ', id)) as text")
    got = reshard(rows, 4, 16).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 30_000 and sizes.max() <= 1.1 * sizes.mean()
    assert all(sorted(s["slot"]) == list(range(len(s))) for _, s in got.groupby("shard"))
    assert reshard(rows.limit(0), 4, 16).count() == 0


def test_only_changed_shards_are_written(spark, tmp_path):
    rows = spark.createDataFrame([(1, 0, 0), (2, 1, 1), (3, 1, 2), (4, 3, 3)], "doc_id bigint, old_shard int, shard int")
    assert write_changed_shards(rows, str(tmp_path / "out")) == [1, 2]
    assert {(r["doc_id"], r["shard"]) for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {(2, 1), (3, 2)}


def test_documents_move_with_all_their_columns(spark, documents, tmp_path):
    folder = str(tmp_path / "shards")
    got = {r["doc_id"]: r for r in reshard(documents, 12, 16, folder).collect()}
    stored = {r["doc_id"]: r for r in spark.read.parquet(folder).collect()}
    assert any(r["old_shard"] != r["shard"] for r in got.values())
    for row in documents.collect():
        new = got[row["doc_id"]]
        assert all(new[c] == row[c] for c in documents.columns)
        if new["old_shard"] != new["shard"] or row["doc_id"] in stored:
            assert all(stored[row["doc_id"]][c] == new[c] for c in [*documents.columns, "shard"])


def test_unchanged_shards_are_not_written(spark, documents, tmp_path):
    folder = tmp_path / "shards"
    got = reshard(documents, 1, 1, str(folder)).toPandas()
    assert sorted(got["slot"]) == list(range(documents.count())) and not list(folder.glob("shard=*"))


def test_own_columns_of_the_same_names_stay(spark):
    rows = spark.range(2000).selectExpr("id as doc_id", "concat('text ', id) as text", "'mine' as shard", "id as slot", "-1 as size", "'f' as _file", "'o' as old_shard",
                                        "map('a', id) as extra")
    for old, new in ((12, 16), (1, 1)):
        got = reshard(rows, old, new)
        assert got.columns == [*rows.columns, "size_", "text_crc32", "old_shard_", "shard_", "slot_"]
        made = got.toPandas()
        assert len(made) == 2000 and set(made["shard"]) == {"mine"} and (made["slot"] == made["doc_id"]).all()
        assert all(sorted(s["slot_"]) == list(range(len(s))) for _, s in made.groupby("shard_"))


def test_only_the_common_text_is_spread(spark):
    rows = spark.range(60_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'the same text everywhere', concat('text ', id % 20000)) as text")
    got = reshard(rows, 4, 150).toPandas()
    sizes, parted = got.groupby("shard")["size"].sum(), got.groupby("text")["shard"].nunique()
    assert len(got) == 60_000 and parted[parted > 1].index.tolist() == ["the same text everywhere"]
    assert len(sizes) == 150 and sizes.max() <= 1.6 * sizes.mean()
