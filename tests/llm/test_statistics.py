"""Text statistics and quality rules against plain Python."""

from __future__ import annotations

import re

import numpy as np

from shelfwise.llm import quality_rules
from shelfwise.llm.quality_rules import Condition, learn_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(8)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeated)


def test_statistics_equal_plain_counts(documents, odd_texts):
    rows = quality_rules.with_statistics(documents.select("doc_id", "text").unionAll(odd_texts), "stats").collect()
    assert len(rows) == documents.count() + odd_texts.count()
    for row in rows:
        s = row["stats"]
        got = s["n_words"], s["word_chars"], s["n_symbols"], s["n_dup_lines"], s["n_repeat_words"]
        assert got == plain_statistics(row["text"]), row["doc_id"]


def test_rules_find_a_planted_conjunction():
    random = np.random.default_rng(1)
    rows = {"a": random.random(3000), "b": random.random(3000), "c": random.random(3000)}
    bad = (rows["a"] > 0.7) & (rows["b"] <= 0.4)
    rules = learn_rules(rows, bad)
    caught = np.logical_or.reduce([np.logical_and.reduce([c.holds(rows) for c in rule]) for rule in rules])
    assert (caught == bad).mean() > 0.98
    assert all(c.measure != "c" for c in rules[0])


def test_no_pattern_gives_no_rule():
    random = np.random.default_rng(2)
    assert learn_rules({"a": random.random(2000)}, random.random(2000) < 0.3) == []
    assert learn_rules({"a": np.zeros(0)}, np.zeros(0, bool)) == []


def test_verdict_names_the_first_rule_that_rejects(odd_texts):
    rules = [(Condition("symbols_per_word", True, 0.2),), (Condition("words", False, 50.0),)]
    got = {r["doc_id"]: r["why"] for r in quality_rules.judge(odd_texts, rules, "stats", "why").collect()}
    assert got[4] == got[5] == got[7] == "fewer than 20 words"
    assert got[1] == "repeated passages"
    assert got[12] is None


def test_good_texts_keep_their_columns(spark, documents, labels):
    clashing = documents.selectExpr("*", "doc_id as text_statistics", "source as Rejected_By")
    kept = quality_rules.keep_good(clashing, labels)
    assert kept.columns == clashing.columns and 0 < kept.count() < documents.count()
    assert quality_rules.keep_good(documents.limit(0), labels).count() == 0
    assert quality_rules.keep_good(documents, labels.limit(0)).count() > 0


def test_as_many_rules_as_the_labels_support():
    random = np.random.default_rng(2)
    value = random.integers(0, 40, 30_000) + 0.5
    rules = learn_rules({"a": value}, value.astype(int) % 2 == 0, longest=2)
    assert len(rules) > 15
