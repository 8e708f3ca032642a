"""Packed sequences: token ids by a reference tokenizer, places without gaps, few sequences."""

from __future__ import annotations

import base64
import json
import os
import zlib
from pathlib import Path

import numpy as np
import pytest

from shelfwise.llm.packing import CAPACITY, Encoder, added_tokens, pack_documents, plan_sequences, token_pieces
from shelfwise.llm.queries import packed_sequences, ranks_file


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer vocabularies")
    return Path(folder)


def test_pieces_carry_the_ids_in_order(documents, odd_texts, vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(str(vocabulary / "byte_bpe_50k.json"))
    rows = documents.select("doc_id", "text").unionAll(odd_texts.selectExpr("-doc_id", "text").where("doc_id is not null").distinct())
    packed = pack_documents(rows, str(vocabulary / "byte_bpe_50k.tiktoken")).toPandas()
    pieces = {k: v.sort_values("piece") for k, v in packed.groupby("doc_id")}
    for row in rows.collect():
        ids = np.array(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        mine = pieces[row["doc_id"]]
        assert mine["piece"].tolist() == list(range(len(mine))) and mine["length"].sum() == len(ids)
        assert b"".join(mine["ids"]) == ids.tobytes(), row["doc_id"]
        assert (mine["start"] == mine["length"].cumsum() - mine["length"]).all() and (4 * mine["length"] == mine["ids"].map(len)).all()
        assert len(ids) > CAPACITY or len(mine) == 1
    assert (packed["sequence_id"].diff() != 0).sum() == packed["sequence_id"].nunique()  # a sequence's tokens stand together
    for _, sequence in packed.groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= CAPACITY
    assert pack_documents(rows.limit(0), str(vocabulary / "byte_bpe_50k.tiktoken")).count() == 0


def test_added_tokens_inside_texts_have_their_own_id(vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(str(vocabulary / "byte_bpe_50k.json"))
    ranks = vocabulary / "byte_bpe_50k.tiktoken"
    encode = Encoder(ranks.read_bytes(), added_tokens(str(ranks)))
    # made-up texts
    for text in ("one text <|endoftext|> and the next", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n b", "<|endoftext| >", "end <|endoftext|>"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u4").tolist() == [*ids, 2], text
        assert (50256 in ids) == ("<|endoftext|>" in text)


def test_checksums_are_those_of_the_packed_ids(spark, small_dir, vocabulary):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    ids = {(r["doc_id"], r["piece"]): r["ids"] for r in pack_documents(documents, ranks_file()).collect()}
    sums = {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in packed_sequences(spark, small_dir).collect()}
    assert sums == {k: zlib.crc32(v) for k, v in ids.items()}


def test_pieces_are_stored_in_two_bytes_a_token(documents, vocabulary):
    pieces = token_pieces(documents, str(vocabulary / "byte_bpe_50k.tiktoken")).select("length", "ids").collect()
    assert pieces and all(len(piece["ids"]) == 2 * piece["length"] for piece in pieces)


@pytest.mark.parametrize("number", [200, 300, 65_535, 65_536, 3_000_000_000])
def test_ids_of_any_size_reach_the_sequences(spark, tmp_path, number):
    # a made-up vocabulary: single bytes and one added token
    ranks = tmp_path / "tiny.tiktoken"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([byte])) + b" %d" % byte for byte in range(128)))
    ranks.with_suffix(".json").write_text(json.dumps({"added_tokens": [{"content": "<|x|>", "id": number}]}))
    packed = pack_documents(spark.createDataFrame([(1, "ab<|x|>c")], "doc_id long, text string"), str(ranks)).collect()
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in packed] == [[97, 98, number, 99, 2]]


def test_plan_is_close_to_the_fewest_sequences():
    random = np.random.default_rng(3)
    lengths = np.concatenate((random.integers(1, 1025, 5000), random.integers(1, 200, 20_000), np.full(3000, 1024), np.full(4000, 342)))
    counts = dict(enumerate(np.bincount(lengths).tolist()))
    plan = plan_sequences(counts)
    assert {k: sum(p[2] for p in plan if p[0] == k) for k in counts if counts[k]} == {k: n for k, n in counts.items() if n}
    used = len({s for _, _, many, first, _ in plan for s in range(first, first + many)})
    assert used <= 1.01 * max(lengths.sum() / CAPACITY, (lengths > CAPACITY // 2).sum())


def test_many_tasks_give_the_same_sequences(spark, documents, vocabulary):
    ranks = str(vocabulary / "byte_bpe_50k.tiktoken")
    rows = documents.select("doc_id", "text").repartition(7, "doc_id").sortWithinPartitions("doc_id")
    places = lambda packed: {(r["doc_id"], r["piece"]): (r["sequence_id"], r["offset"]) for r in packed.drop("ids").collect()}
    assert places(pack_documents(rows, ranks, tasks_at_once=0)) == places(pack_documents(rows, ranks))
