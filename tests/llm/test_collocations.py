"""Phrases and their scores, compared with a plain count of every run of words."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from shelfwise.llm import collocations


def plain(rows, least, top=2000):
    counts = Counter()
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            found = [x for x in re.split("[ \t]", piece) if x]
            for size in (0, 1, 2, 3):
                for i in range(len(found) - size + 1 if size else len(found)):
                    counts[lang or "und", tuple(found[i:i + size])] += 1
    out = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < least:
            continue
        if any(100 * n >= 50 * a for (other, longer), n in counts.items()
               if len(phrase) == 2 and len(longer) == 3 and other == lang and phrase in (longer[:2], longer[1:]) and n >= least):
            continue
        score, k = min((1_000_000 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase)))
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    return {(lang, rank, phrase.decode(), -a, l, r, counts[lang, ()], -score)
            for lang, found in out.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)}


#: Made-up lines: overlaps, tabs, punctuation between words, capitals, other scripts, words beside longer phrases.
LINES = ["new york city is new york  City\tis big", "a a a a a. a a", "New York, new! york", "straße ÉCOLE école straße École", "\x0b\r\n ;", "",
         "one two three one two four one two five", "b\x00c b\x00c d"]


@pytest.mark.parametrize("bits", [64, 3])
def test_equals_plain_count(spark, bits):
    """With 3 bits, nearly all fingerprints collide."""
    rows = [(("en", "de", None, "und")[i % 4], LINES[i % len(LINES)]) for i in range(90)] + [(None, None), ("en", " ".join(LINES) * 40)]
    runs = collocations.frequent_runs(spark.createDataFrame(rows, "lang string, text string"), least=4, print_bits=bits)
    assert {tuple(r) for r in collocations.best_phrases(runs).collect()} == plain(rows, 4)


def test_documents_of_the_corpus(spark, documents):
    rows = [(r.lang, r.text) for r in documents.select("lang", "text").collect()]
    got = collocations.mine_collocations(documents.withColumn("n", documents.doc_id).withColumn("print", documents.doc_id))
    assert {tuple(r) for r in got.collect()} == plain(rows, 10)
    assert collocations.mine_collocations(documents.limit(0)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_000_000, 7_000_000_000_001, 5_000_000_000_003
    runs = spark.createDataFrame([("en", "", 0, 10**14), ("en", "x", 1, l), ("en", "y", 1, r), ("en", "x y", 2, a)], "lang string, phrase string, size int, n bigint")
    assert collocations.score_runs(runs).first()["score"] == 1_000_000 * a * a // (l * r)
