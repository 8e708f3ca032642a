"""Licence scans with a positional index of rare words.

Each licence template is known by the words that fewest documents contain. A
document's occurrences of these words are looked up, and each says where the
template would have to begin. Where enough of them agree, the template's
mandatory phrases are verified word by word. A licence's own full text often
names other licences; what stands inside one is a mention and gives no label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm import words as w
from shelfwise.llm.columns import append_struct

#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Template:
    """Wording that shows a licence. ``covers`` is given for the beginning of a licence's full text: about how many words that has."""

    label: str
    text: str
    mandatory: tuple[str, ...]
    covers: int = 0


#: Usual wording of licence notices, with the phrases that must not be missing.
TEMPLATES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Template("gpl-3.0", "licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    Template("gpl-2.0", "licensed under the GNU General Public License, version 2", ("gnu general public license version 2",)),
    Template("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of "
             "the License, or (at your option) any later version",
             ("gnu general public license as published by", "either version 3 of the license")),
    Template("gpl-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of "
             "the License, or (at your option) any later version",
             ("gnu general public license as published by", "either version 2 of the license")),
    Template("lgpl", "licensed under the GNU Lesser General Public License, version", ("lesser general public license",)),
    Template("agpl-3.0", "licensed under the GNU Affero General Public License, version 3", ("affero general public license",)),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    Template("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    Template("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    Template("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Template("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4 0",)),
    Template("mit", "Released under the MIT License", ("mit license",)),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction",
             ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
             ("distribute this software for any purpose with or without fee",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met", ("redistribution and use in source and binary forms",)),
    Template("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    Template("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1",
             ("subject to the mozilla public license version 1 1",)),
    Template("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
             ("waived all copyright and related or neighboring rights",)),
    # How the full texts begin.
    Template("apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
             "AND DISTRIBUTION", ("apache license version 2 0 january 2004",), 1600),
    Template("gpl-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", ("gnu general public license version 3 29 june 2007",), 5500),
    Template("gpl-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", ("gnu general public license version 2 june 1991",), 2900),
    Template("lgpl", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", ("lesser general public license version 3 29 june 2007",), 1200),
    Template("lgpl", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", ("lesser general public license version 2 1 february 1999",), 4300),
    Template("agpl-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
             ("affero general public license version 3 19 november 2007",), 5400),
    Template("mpl-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates",
             ("mozilla public license version 2 0", "contributor means each individual or legal entity"), 2600),
    Template("mpl-1.1", "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions. 1.0.1. \"Commercial Use\" means distribution or otherwise making the "
             "Covered Code available to a third party", ("mozilla public license version 1 1", "commercial use means distribution"), 3800),
    Template("cc0-1.0", "CC0 1.0 Universal Statement of Purpose The laws of most jurisdictions throughout the world automatically confer exclusive "
             "Copyright and Related Rights", ("most jurisdictions throughout the world automatically confer exclusive copyright and related rights",), 1000),
    Template("artistic-2.0", "This license establishes the terms under which a given free software Package may be copied, modified, distributed, "
             "and/or redistributed", ("terms under which a given free software package may be copied",), 1300),
)
RARE_WORDS = 6
#: Words by which parts of a template may be out of place.
SLACK = 8
FIELDS = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return w.split(data, np.array([0, len(data)]), w.NOT_ALPHANUMERIC, w.LOWER).hashes


def _places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand consecutively."""
    at = np.flatnonzero(words[:max(len(words) - len(phrase) + 1, 0)] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[words[at + k] == phrase[k]]
    return at


class Scanner:
    """The index over the templates' rare words, given in how many texts each of their words occurs."""

    def __init__(self, templates: tuple[Template, ...], frequencies: dict[int, int], phrases: dict[str, str]):
        self.phrases = [(_hashes(p), label) for p, label in phrases.items()]
        self.templates = [(t.label, _hashes(t.text), [_hashes(m) for m in t.mandatory], t.covers) for t in templates]
        postings, self.needed = [], []
        for number, (_, words, *_) in enumerate(self.templates):
            rare = sorted(set(words.tolist()), key=lambda x: (frequencies.get(x, 0), x))[:RARE_WORDS]
            postings += [(h, number, i) for i, h in enumerate(words.tolist()) if h in rare]
            self.needed.append(-(-2 * len(rare) // 3))
        self.keys, self.template, self.position = (np.array(x, kind) for x, kind in zip(zip(*sorted(postings), strict=True), (np.uint64, int, int), strict=True))

    def __call__(self, texts: pa.Array) -> list:
        rows = [r for data, cuts in w.slices(texts) for r in self._scan(w.split(data, cuts, w.NOT_ALPHANUMERIC, w.LOWER))]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
        return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]

    def _scan(self, words: w.Words) -> Iterator[tuple]:
        texts = len(words.counts)
        starts: list[list[int]] = [[] for _ in range(texts)]
        base: list[set[str]] = [set() for _ in range(texts)]
        for phrase, label in self.phrases:
            at = _places(words.hashes, phrase)
            text = np.searchsorted(words.bounds, at, "right") - 1
            for i, t in zip(at.tolist(), text.tolist(), strict=True):
                if i + len(phrase) <= words.bounds[t + 1]:
                    starts[t].append(i - int(words.bounds[t]))
                    base[t].add(label)
        found = self._templates(words)
        for t in range(texts):
            labels = base[t] | found.get(t, {}).keys()
            score = max([0.5 * bool(base[t]), *found.get(t, {}).values()])
            yield (int(words.counts[t]), len(starts[t]), min(starts[t], default=None), max(starts[t], default=None),
                   ",".join(sorted(base[t])), ",".join(sorted(labels)), score)

    def _templates(self, words: w.Words) -> dict[int, dict[str, float]]:
        """Templates found in each text, with the share of their words that stand in place."""
        known = np.flatnonzero(np.isin(words.hashes, self.keys))
        first = np.searchsorted(self.keys, words.hashes[known], "left")
        many = np.searchsorted(self.keys, words.hashes[known], "right") - first
        at = np.repeat(known, many)
        posting = np.repeat(first, many) + np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)
        text, template = np.searchsorted(words.bounds, at, "right") - 1, self.template[posting]
        begin = at - self.position[posting]
        hits: dict[int, list[tuple[str, int, int, float]]] = {}                # of each text: label, place, words covered, share
        for shift in (0, SLACK):
            spot = (begin + shift) // (2 * SLACK)
            votes = np.unique(np.stack((text, template, spot, self.keys[posting].view(np.int64))), axis=1)
            spots, count = np.unique(votes[:3], axis=1, return_counts=True)
            for (t, k, s), n in zip(spots.T.tolist(), count.tolist(), strict=True):
                if n >= self.needed[k]:
                    label, wanted, mandatory, covers = self.templates[k]
                    low = max(s * 2 * SLACK - shift - SLACK, int(words.bounds[t]))
                    here = words.hashes[low:min(low + len(wanted) + 4 * SLACK, int(words.bounds[t + 1]))]
                    if all(len(_places(here, m)) for m in mandatory):
                        share = float(np.isin(wanted, here).mean())
                        hits.setdefault(t, []).append((label, low, covers, share))
        found: dict[int, dict[str, float]] = {}
        for t, here in hits.items():
            full = [(label, low, low + covers) for label, low, covers, _ in here if covers]
            for label, low, covers, share in here:
                if covers or not any(first <= low < last and label != other for other, first, last in full):
                    found.setdefault(t, {})[label] = max(share, found.get(t, {}).get(label, 0.0))
        return found


def word_frequencies(documents: DataFrame, templates: tuple[Template, ...]) -> dict[int, int]:
    """In how many of all documents each word of the templates occurs."""
    known = np.unique(np.concatenate([_hashes(t.text) for t in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for data, cuts in w.slices(batch.column(0)):
                words = w.split(data, cuts, w.NOT_ALPHANUMERIC, w.LOWER)
                here = np.isin(words.hashes, known)
                pairs = np.unique(words.text_of[here] * len(known) + np.searchsorted(known, words.hashes[here]))
                total += np.bincount(pairs % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "texts"])

    rows = documents.select("text").mapInArrow(count, "word bigint, texts bigint").groupBy("word").agg(F.sum("texts").alias("texts"))
    return {int(known[r["word"]]): r["texts"] for r in rows.collect()}


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES, phrases: dict[str, str] | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of the naming phrases and the next two columns
    are the first and last of them (null without any). ``labels`` adds the
    licences whose templates are found, but for those that only the full text
    of another licence mentions. ``score`` is the largest share of a
    found template's words, at least 0.5 with a naming phrase, else 0. Empty
    and null texts have no words; repeated rows are scanned like any others.
    """
    scanner = Scanner(templates, word_frequencies(documents, templates), PHRASES if phrases is None else phrases)
    return append_struct(documents.select("doc_id", "text"), "text", "scan", FIELDS, scanner).select("doc_id", "scan.*")
