"""Packing of tokenised documents into sequences of fixed length.

Only lengths matter for packing, and there are at most as many lengths as a
sequence has tokens. So the plan is made on counts per length, for any number
of documents: pieces above a third of the capacity are matched in pairs, the
longest with the longest that still fits; the smaller ones then go where they
leave the least room. Each piece finds its place in the plan by its number
among the pieces of its length, and its token ids go there with it. Until then
ids take only as many bytes as the vocabulary needs: they are most of what is
stored and shuffled.
"""

from __future__ import annotations

import base64
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from shelfwise.llm.columns import written

CAPACITY = 1024
#: How byte-level BPE vocabularies of 50k tokens split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 2
_WORDS_KEPT = 400_000
#: Tasks whose counts, up to 16 KB each, may be sent to all executors at once.
TASKS_AT_ONCE = 4096


class _Ids(dict):
    """Token ids, as bytes, of chunks seen so far."""

    def __init__(self, encode, lead: str):
        super().__init__()
        self.encode, self.lead = encode, lead

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        numbers = self.encode(self.lead + chunk)
        ids = self[chunk] = pack(f"<{len(numbers)}I", *numbers)
        return ids


class Encoder:
    """Token ids of whole texts, followed by the end token, as little-endian 32-bit numbers.

    No token crosses a single space before a visible character, so texts are
    encoded chunk by chunk there, and frequent chunks only once. ``added``
    gives the tokens with an id of their own wherever a text has them; what
    stands between them is encoded like separate texts.
    """

    def __init__(self, ranks: bytes, added: dict[str, int]):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encode = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self.chunks = _Ids(self.encode, " ")
        self.wide_space = re.compile(r" (?:\s|$)").search
        self.end = np.array([END], "<u4").tobytes()
        self.added = {token: np.array([number], "<u4").tobytes() for token, number in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.parts = re.compile(f"({'|'.join(longest_first)})").split if added else lambda text: [text]

    def __call__(self, text: str | None) -> bytes:
        parts = self.parts(text or "")
        return b"".join(self.added[part] if i % 2 else self._plain(part) for i, part in enumerate(parts)) + self.end

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        if self.wide_space(text):
            return np.array(self.encode(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return np.array(self.encode(first), "<u4").tobytes() + b"".join(map(self.chunks.__getitem__, rest))


def added_tokens(ranks_file: str) -> dict[str, int]:
    """Ids of the added tokens that the vocabulary's JSON file, next to its ranks, lists."""
    listed = json.loads(Path(ranks_file).with_suffix(".json").read_text(encoding="utf-8"))["added_tokens"]
    return {token["content"]: token["id"] for token in listed}


def id_type(ranks_file: str) -> np.dtype:
    """The smallest little-endian number type that holds every id of the vocabulary."""
    ranks = (int(line.split()[1]) for line in Path(ranks_file).read_bytes().splitlines())
    return np.min_scalar_type(max(END, *ranks, *added_tokens(ranks_file).values())).newbyteorder("<")


def token_pieces(documents: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids, and task and number.

    Of a longer document the first piece is the short one. ``number`` counts
    the pieces of equal length within the task that made them. The ids are
    numbers of the vocabulary's ``id_type``.
    """
    ranks, added = documents.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes()), added_tokens(ranks_file)
    narrow = id_type(ranks_file)
    width = narrow.itemsize
    kind = documents.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = Encoder(ranks.value, added), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, pieces, starts, lengths, tokens = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.frombuffer(encoder(text.as_py()), "<u4").astype(narrow).tobytes()
                size = len(ids) // width
                start, piece = 0, 0
                while start < size:
                    length = (size - 1) % capacity + 1 if not start else capacity
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(length)
                    tokens.append(ids[width * start:width * (start + length)])
                    start, piece = start + length, piece + 1
            length = np.array(lengths, np.int64)
            order = np.argsort(length, kind="stable")
            first = np.searchsorted(length[order], length[order])
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - first + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(length), pa.array(tokens, pa.binary()), pa.array(np.full(len(length), task, np.int64)), pa.array(number)],
                ["doc_id", "piece", "start", "length", "ids", "task", "number"])

    fields = T.StructType.fromDDL("piece int, start bigint, length bigint, ids binary, task bigint, number bigint")
    return documents.select("doc_id", "text").mapInArrow(run, T.StructType([T.StructField("doc_id", kind), *fields]))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length.

    Rows of length, first number, count, first sequence, offset: the pieces of
    that length with these consecutive numbers go to consecutive sequences, all
    at the same offset.
    """
    left = {length: n for length, n in counts.items() if n}
    used = defaultdict(int)
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: first sequence and number of sequences
    plan, sequences = [], 0

    def place(length: int, many: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], many, sequence, offset))
        used[length] += many
        left[length] -= many

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left.get(length):
            partner = next((x for x in range(min(capacity - length, length), third, -1) if left.get(x, 0) > (x == length)), 0)
            many = left[length] if not partner else left[length] // 2 if partner == length else min(left[length], left[partner])
            place(length, many, sequences, 0)
            if partner:
                place(partner, many, sequences, length)
            room[capacity - length - partner].append((sequences, many))
            sequences += many
    for length in range(third, 0, -1):
        while left.get(length):
            free = next((x for x in range(length, capacity + 1) if room.get(x)), None)
            if free is None:
                many = -(-left[length] // (capacity // length))
                room[capacity].append((sequences, many))
                sequences += many
                continue
            sequence, there = room[free].pop()
            many = min(there, left[length])
            place(length, many, sequence, capacity - free)
            room[free - length].append((sequence, many))
            if many < there:
                room[free].append((sequence + many, there - many))
    return plan


def pack_documents(documents: DataFrame, ranks_file: str, capacity: int = CAPACITY, tasks_at_once: int = TASKS_AT_ONCE) -> DataFrame:
    """The sequences' tokens: every piece of every document with its sequence_id and offset in that sequence.

    Columns doc_id, piece, start, length, ids (little-endian 32-bit numbers),
    sequence_id, offset. The pieces of a sequence follow each other in one
    partition, so their ids in a row are the sequence. An empty or null text is
    its end token alone. Repeated rows and rows without doc_id are packed like
    any others; an empty table gives no rows. If over ``tasks_at_once`` tasks
    made the pieces, these are shuffled once more, to the counts of their task.
    """
    pieces = written(token_pieces(documents, ranks_file, capacity), "token_pieces")
    per_task = pieces.groupBy("length", "task").count()
    # one row a task: broadcast while they are few, so that the ids are shuffled only once, to their sequences
    before = (per_task.selectExpr("length", "task", "sum(count) over (partition by length order by task) - count as earlier")
              .groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("length", "earlier"))).alias("earlier")))
    lengths = per_task.groupBy("length").agg(F.sum("count").alias("n"), F.max("task").alias("task")).collect()
    counts, few = {r["length"]: r["n"] for r in lengths}, max((r["task"] for r in lengths), default=0) < tasks_at_once
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    # one sorted key for length and number: numbers below 2**52, lengths above
    keys = (plan[:, 0] << 52) + plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "place"))
            at = np.searchsorted(keys, (length << 52) + number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(plan[at, 3] + number - plan[at, 1]), pa.array(plan[at, 4])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    narrow = id_type(ranks_file)

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            ids = [np.frombuffer(x, narrow).astype("<u4").tobytes() for x in batch.column(at).to_pylist()]
            yield batch.set_column(at, "ids", pa.array(ids, pa.binary()))

    numbered = (pieces.join(F.broadcast(before) if few else before, "task")
                .select("doc_id", "piece", "start", "length", "ids", (F.col("number") + F.col("earlier")[F.col("length")]).alias("place")))
    placed = numbered.mapInArrow(run, T.StructType([*numbered.schema.fields[:5], *T.StructType.fromDDL("sequence_id bigint, offset bigint")]))
    return placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(widen, placed.schema)
