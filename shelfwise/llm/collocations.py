"""Collocations: phrases whose words stand together more often than their parts let expect.

Every run of words gets a fingerprint from running sums of a polynomial
(Rabin-Karp), so a task hashes all runs of its texts with a few array
operations. Only fingerprints are shuffled, each with the number of its
occurrences and a pointer to a text that has it; the words themselves are read
from these texts once a phrase has proved frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.llm import words as w
from shelfwise.llm.columns import written

_PIECE_END = w.byte_set(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
_SEPARATORS = _PIECE_END | w.byte_set((0x20, 0x20), (0x09, 0x09))
#: A random number for each byte value, A-Z as a-z. Their sums tell words apart whose hashes are equal by chance.
_WEIGHTS = w.mix(np.arange(1, 257, dtype=np.uint64))[w.LOWER]
#: Occurrences that a task combines at a time.
BATCH = 1 << 21
#: A phrase can only be frequent if the shorter runs in it are. Frequent runs are marked in a table of this many bits
#: (16 MB, whatever the size of the corpus); runs that share a mark cost work, not correctness.
FILTER_BITS = 27
#: The pointer's upper bits check the fingerprint, the lower ones name the text.
_TEXT_BITS = 40
_INPUT = ["text", "text_key", "lang_key"]


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))


def _runs(batch: pa.RecordBatch, sizes: tuple[int, ...], bits: int) -> Iterator[tuple]:
    """For each slice of texts and each size: the words, first word, fingerprint, pointer and count of each run.

    The run of no words stands for the number of all words of a text.
    """
    texts, text_keys, lang_keys = (batch.column(batch.schema.get_field_index(c)) for c in _INPUT)
    text_keys, lang_keys = (x.to_numpy().view(np.uint64) for x in (text_keys, lang_keys))
    before = 0
    for data, cuts in w.slices(texts):
        words = w.split(data, cuts, _SEPARATORS, w.LOWER)
        text_of, n = words.text_of, len(words.hashes)
        piece = np.cumsum(_PIECE_END[data], dtype=np.int64)[words.starts]
        powers, inverse = w.power_tables(n + 1)
        weight = _sums(_WEIGHTS[data])
        letters = w.mix(weight[words.ends] - weight[words.starts])
        total, second = _sums(words.hashes * powers[:n]), _sums(letters * powers[:n])
        for size in sizes:
            if size:
                first = np.arange(max(n - size + 1, 0))
                last = first + size - 1
                first = first[(text_of[first] == text_of[last]) & (piece[first] == piece[last])]
                counts = np.ones(len(first), np.int64)
            else:
                counts = words.counts[words.counts > 0]
                first = words.bounds[:-1][words.counts > 0]
            row = text_of[first] + before
            kind = w.mix(lang_keys + np.uint64(size))[row]
            prints = w.mix((total[first + size] - total[first]) * inverse[first] + kind) >> np.uint64(64 - bits) << np.uint64(64 - bits)
            check = w.mix((second[first + size] - second[first]) * inverse[first] + kind) >> np.uint64(_TEXT_BITS) << np.uint64(_TEXT_BITS)
            yield words, size, row, first, prints, check | (text_keys[row] >> np.uint64(64 - _TEXT_BITS)), counts
        before += len(cuts) - 1


def _combined(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row for each different fingerprint: its occurrences and the smallest pointer."""
    prints, places, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(prints)
    prints, places, counts = prints[order], places[order].view(np.int64), counts[order]
    check = places >> _TEXT_BITS
    new = np.ones(len(prints), bool)
    new[1:] = (prints[1:] != prints[:-1]) | (check[1:] != check[:-1])
    first = np.flatnonzero(new)
    if len(first):
        places, counts = np.minimum.reduceat(places, first), np.add.reduceat(counts, first)
    return pa.RecordBatch.from_arrays([pa.array(prints[first].view(np.int64)), pa.array(places), pa.array(counts)],
                                      ["print", "place", "n"])


def _marked(marks: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slot = prints >> np.uint64(64 - FILTER_BITS)
    return (marks[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _frequent(texts: DataFrame, sizes: tuple[int, ...], least: int, bits: int, marks: np.ndarray | None = None) -> DataFrame:
    """Fingerprints of the runs that occur at least so often: print, letters (its check), n and place."""
    shared = None if marks is None else texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size_of_parts = [], 0
        for batch in batches:
            shorter = None
            for words, size, _, first, prints, places, counts in _runs(batch, sizes, bits):
                if shared is not None and size < max(sizes):  # the runs one word shorter decide about the longer ones
                    shorter = np.zeros(len(words.hashes) + 1, bool)
                    shorter[first[_marked(shared.value, prints)]] = True
                    continue
                if shorter is not None:
                    keep = shorter[first] & shorter[first + 1]
                    prints, places, counts = prints[keep], places[keep], counts[keep]
                parts.append((prints, places, counts))
                size_of_parts += len(prints)
                if size_of_parts >= BATCH:
                    yield _combined(parts)
                    parts, size_of_parts = [], 0
        if parts:
            yield _combined(parts)

    # Tasks have combined their rows already, so they are dealt out first and summed after that.
    return (texts.mapInArrow(count, "print bigint, place bigint, n bigint").repartition("print")
            .groupBy("print", F.shiftrightunsigned("place", _TEXT_BITS).alias("letters"))
            .agg(F.sum("n").alias("n"), F.min("place").alias("place")).where(F.col("n") >= least))


def _marks(frequent: DataFrame) -> np.ndarray:
    """The table of bits in which every frequent fingerprint is marked."""
    slot = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    cells = (frequent.select(F.shiftright(slot, 6).alias("cell"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow())
    marks = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    marks[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return marks


def _spelled(texts: DataFrame, frequent: DataFrame, sizes: tuple[int, ...], bits: int) -> DataFrame:
    """The words of every frequent run, read from the text that its pointer names."""
    key = F.col("place").bitwiseAND((1 << _TEXT_BITS) - 1)
    wanted = frequent.groupBy(key.alias("key")).agg(F.collect_list("print").alias("prints"), F.collect_list("letters").alias("letters"),
                                                    F.collect_list("n").alias("counts"))
    found = texts.join(wanted, F.shiftrightunsigned("text_key", 64 - _TEXT_BITS) == F.col("key"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 64):
                yield _spell(whole.slice(at, 64), sizes, bits)

    return found.mapInArrow(spell, "lang string, phrase string, size int, n bigint").groupBy("lang", "phrase", "size").agg(F.max("n").alias("n"))


def _spell(batch: pa.RecordBatch, sizes: tuple[int, ...], bits: int) -> pa.RecordBatch:
    lists = [batch.column(batch.schema.get_field_index(c)) for c in ("prints", "letters", "counts")]
    prints, letters, counts = (x.flatten().to_numpy() for x in lists)
    lengths = np.diff(lists[0].offsets.to_numpy())
    row_of = np.repeat(np.arange(len(batch)), lengths)
    # One number for fingerprint, check and row finds the wanted runs among those of the texts.
    mark = lambda p, c, row: w.mix(p ^ w.mix(c * np.uint64(1 << 24) + row.astype(np.uint64)))
    wanted = mark(prints.view(np.uint64), letters.view(np.uint64), row_of)
    order = np.argsort(wanted)
    langs, out = batch.column(batch.schema.get_field_index("lang")).to_pylist(), ([], [], [], [])
    for words, size, row, first, found, places, _ in _runs(batch, sizes, bits):
        if not len(first) or not len(wanted):
            continue
        marks, once = np.unique(mark(found, places >> np.uint64(_TEXT_BITS), row), return_index=True)
        at = np.minimum(np.searchsorted(wanted, marks, sorter=order), len(wanted) - 1)
        hit = wanted[order[at]] == marks
        for i, which in zip(once[hit].tolist(), order[at[hit]].tolist(), strict=True):
            run = range(first[i], first[i] + size)
            out[0].append(langs[row[i]])
            out[1].append(b" ".join(w.LOWER[words.data[words.starts[k]:words.ends[k]]].tobytes() for k in run).decode())
            out[2].append(size)
            out[3].append(counts[which])
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out, (pa.string(), pa.string(), pa.int32(), pa.int64()), strict=True)],
                                      ["lang", "phrase", "size", "n"])


def frequent_runs(documents: DataFrame, longest: int = 3, least: int = 10, print_bits: int = 64) -> DataFrame:
    """Runs of up to ``longest`` words that occur at least ``least`` times: lang, phrase, size, n.

    Words end at spaces, tabs and punctuation, runs do not cross punctuation or
    line ends, and A-Z counts as a-z. Languages (``lang``; null is ``und``) are
    counted apart. The phrase of no words has the number of all words. Null and
    empty texts have no words; repeated rows count as often as they occur.
    Runs whose fingerprints (of ``print_bits`` bits) are equal by chance stay
    apart by a second polynomial over sums of their letters.
    """
    texts = documents.where("text is not null").select(
        "text", F.coalesce("lang", F.lit("und")).alias("lang"), F.xxhash64("text").alias("text_key"),
        F.xxhash64(F.coalesce("lang", F.lit("und"))).alias("lang_key"))
    counted = written(_frequent(texts.select(*_INPUT), tuple(range(min(longest, 2) + 1)), least, print_bits), "runs")
    frequent = counted
    for size in range(3, longest + 1):
        counted = written(_frequent(texts.select(*_INPUT), (size - 1, size), least, print_bits, _marks(counted)), "runs")
        frequent = frequent.unionAll(counted)
    return written(_spelled(texts, frequent, tuple(range(longest + 1)), print_bits), "phrases")


def score_runs(runs: DataFrame, covered: int = 50) -> DataFrame:
    """Phrases of two words and more with their score, from the counts of all frequent runs.

    A phrase that occurs a times is cut in two where its parts, l and r times
    in the corpus, are commonest: the score is 1,000,000 a^2 / (l r), rounded
    down. Of equal cuts the first counts. A phrase is left out if a longer one
    around it has at least ``covered`` percent of its occurrences.
    """
    spread = F.split("phrase", " ")
    phrases = runs.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), spread.alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = (phrases.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail")))
    known = runs.select("lang", "phrase", "n")
    cuts = (cuts.join(known.toDF("lang", "head", "l"), ["lang", "head"]).join(known.toDF("lang", "tail", "r"), ["lang", "tail"]))
    exact = "cast({} as decimal(19, 0))"
    score = F.expr(f"({exact.format('a')} * {exact.format('a')} * 1000000) div ({exact.format('l')} * {exact.format('r')})")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = (phrases.where("size > 2").select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
             .select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
             .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    totals = runs.where("size = 0").select("lang", "n")  # one row for each language
    return (scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
            .join(F.broadcast(totals), "lang").drop("longer"))


def best_phrases(runs: DataFrame, top: int = 2000) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n, score, ordered by score, then a, then phrase."""
    def ranked(phrases: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return phrases.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)

    # A large language is ranked in parts first, so its last task gets few rows.
    parts = ranked(score_runs(runs).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64))), "lang", "part")
    return ranked(parts, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_collocations(documents: DataFrame, top: int = 2000, longest: int = 3, least: int = 10) -> DataFrame:
    """The best phrases of all documents (columns text and lang), as ``best_phrases`` returns them."""
    return best_phrases(frequent_runs(documents, longest, least), top)
