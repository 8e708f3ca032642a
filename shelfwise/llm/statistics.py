"""Counts that describe how a text is written, for whole texts of any length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfwise.llm import words as w

#: Struct fields of the statistics, in the order in which ``text_statistics`` returns them.
FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "n_stutters bigint, n_capitals bigint, n_lines bigint")
WINDOW = 8
_SYMBOLS = w.byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_CAPITALS = w.byte_set((0x41, 0x5A))
_CONTINUATION = w.byte_set((0x80, 0xBF))


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Per text: words and their code points, symbols, repeated lines, words in
    repeated 8-word windows, words equal to the one before, capitals A-Z, lines with a word.

    Words end at ASCII white space. A null text counts as empty: all zero.
    """
    parts = [_of_slice(data, cuts) for data, cuts in w.slices(texts)]
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 8


def _of_slice(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, ...]:
    words = w.split(data, cuts, w.WHITE_SPACE)
    chars = w.sums(~(w.WHITE_SPACE | _CONTINUATION)[data], cuts)
    stutter = np.zeros(len(words.hashes), bool)
    stutter[1:] = words.hashes[1:] == words.hashes[:-1]
    stutter[words.bounds[:-1][words.counts > 0]] = False
    dup_lines, lines = _lines(data, cuts)
    return (words.counts, chars, w.sums(_SYMBOLS[data], cuts), dup_lines, _repeated_words(words),
            w.sums(stutter, words.bounds), w.sums(_CAPITALS[data], cuts), lines)


def _repeats(keys: np.ndarray, later_only: bool) -> np.ndarray:
    """Flags of the keys that occur before (later_only), or anywhere else as well."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:]] = same
    if not later_only:
        flags[order[:-1]] |= same
    return flags


def _lines(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lines = w.split(data, cuts, w.NEW_LINE)
    visible = np.concatenate(([0], np.cumsum(~w.WHITE_SPACE[data], dtype=np.int64)))
    has_word = visible[lines.ends] > visible[lines.starts]
    text_of = lines.text_of
    again = np.zeros(len(has_word), bool)
    again[has_word] = _repeats(lines.hashes[has_word] ^ w.mix(text_of[has_word].astype(np.uint64)), True)
    return w.sums(again, lines.bounds), w.sums(has_word, lines.bounds)


def _repeated_words(words: w.Words) -> np.ndarray:
    long_enough = words.counts >= WINDOW
    keys, bounds = w.shingles(words, WINDOW)
    runs = np.diff(bounds)
    text_of = np.repeat(np.arange(len(runs)), runs)
    full = long_enough[text_of]
    again = np.zeros(len(keys), bool)
    again[full] = _repeats(keys[full] ^ w.mix(text_of[full].astype(np.uint64)), False)
    first = (np.arange(len(keys)) - bounds[text_of] + words.bounds[text_of])[again]
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + WINDOW, -1)
    return w.sums(np.cumsum(cover[:-1]) > 0, words.bounds)
