"""Benchmark items in documents against exact containment in plain Python."""

from __future__ import annotations

import re

from shelfwise.llm import decontamination
from shelfwise.llm.decontamination import drop_contaminated, find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingle_set(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_leaks_equal_exact_containment(spark, documents, small_dir):
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    wanted = [(r["item_id"], shingle_set(r["text"])) for r in items.collect()]
    hidden = max((r["text"] for r in items.collect() if r["text"]), key=len)
    filler = " ".join(f"f{i}" for i in range(40_000))
    rows = documents.select("doc_id", "text").unionAll(
        spark.createDataFrame([(90_001, f"{filler} {hidden.upper()} {filler}"), (90_002, filler), (None, hidden), (90_003, None), (90_004, "")],
                              "doc_id bigint, text string"))
    expected = {}
    for r in rows.collect():
        own = shingle_set(r["text"])
        ids = sorted(i for i, s in wanted if s and 100 * len(s & own) >= 80 * len(s))
        if ids:
            expected[r["doc_id"]] = ids
    got = {r["doc_id"]: sorted(r["item_ids"]) for r in find_leaks(rows, items).collect()}
    assert got == expected and {90_001, None} <= got.keys()


def test_clean_documents_keep_their_columns(spark, documents, small_dir):
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    clashing = documents.selectExpr("*", "'mine' as leak", "7 as Item_Ids")
    kept, leaks = drop_contaminated(clashing, items), find_leaks(documents, items)
    assert kept.columns == clashing.columns
    assert kept.count() + leaks.count() == documents.count()
    assert drop_contaminated(documents, items.limit(0)).count() == documents.count()
    assert find_leaks(documents.limit(0), items).count() == 0


def test_several_blocks_of_items_give_one_row(spark, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(f"item{i}word{k}" for k in range(12))) for i in range(30)], "item_id bigint, text string")
    texts = [r["text"] for r in items.orderBy("item_id").collect()]
    rows = spark.createDataFrame([(1, " and ".join(texts)), (2, texts[4]), (3, "nothing of it at all")], "doc_id bigint, text string")
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1000)
    got = [(r["doc_id"], sorted(r["item_ids"]), r["containment"]) for r in find_leaks(rows, items).orderBy("doc_id").collect()]
    assert got == [(1, list(range(30)), 1.0), (2, [4], 1.0)]
    assert [r["doc_id"] for r in drop_contaminated(rows, items).collect()] == [3]
