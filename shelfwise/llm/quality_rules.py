"""Quality rules learned as a decision list.

Sequential covering learns what low-quality texts look like: each rule is a
conjunction of thresholds on readable statistics, grown condition by condition
on two thirds of the labelled texts and pruned on the rest. The list becomes
one ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.llm.columns import append_struct, free_name, labelled_texts
from shelfwise.llm.statistics import FIELDS, text_statistics

#: Measures that conditions may test, as SQL over the statistics.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "chars_per_word": "word_chars / n_words",
    "repeated_word_share": "n_repeat_words / n_words",
    "stutter_share": "n_stutters / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
    "capital_share": "n_capitals / word_chars",
    "words": "n_words",
}
SAMPLE = 20_000


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.measure] > self.threshold if self.above else rows[self.measure] <= self.threshold

    def sql(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(next(iter(rows.values()))), bool)


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, thresholds: dict[str, np.ndarray], longest: int) -> Rule:
    """Adds the condition with the largest information gain until only bad texts are left."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < longest and (~bad[inside]).any() and bad[inside].any():
        before = np.log2(bad[inside].mean())
        best, gained = None, 1e-9
        for name, cuts in thresholds.items():
            at = np.searchsorted(cuts, rows[name][inside], "left")
            good_at = np.bincount(at[~bad[inside]], minlength=len(cuts) + 1).cumsum()
            bad_at = np.bincount(at[bad[inside]], minlength=len(cuts) + 1).cumsum()
            for above, b, g in ((False, bad_at[:-1], good_at[:-1]), (True, bad_at[-1] - bad_at[:-1], good_at[-1] - good_at[:-1])):
                gain = np.where(b > 0, b * (np.log2(np.maximum(b, 1) / np.maximum(b + g, 1)) - before), 0)
                if len(gain) and gain.max() > gained:
                    best, gained = Condition(name, above, float(cuts[gain.argmax()])), gain.max()
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def _worth(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, float]:
    """Of the texts that the rule covers: bad minus good as a share, and the smoothed share of bad ones."""
    covered = _holds(rule, rows)
    b, g = int((covered & bad).sum()), int((covered & ~bad).sum())
    return (b - g) / max(b + g, 1), (b + 1) / (b + g + 2)


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, longest: int = 4) -> list[Rule]:
    """Ordered rules for bad texts; none if the labels show no pattern.

    A rule stays only if at least ``precision`` of what it covers among the
    pruning texts, smoothed by one text of each kind, is bad. The first rule
    that fails this ends the list.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    thresholds = {}
    for name, values in rows.items():
        steps = np.unique(np.quantile(values, np.linspace(0, 1, 201))) if len(values) else np.zeros(0)
        thresholds[name] = np.round((steps[1:] + steps[:-1]) / 2, 4)
    for turn in count():
        prune = left & ((np.arange(len(bad)) + turn) % 3 == 0)
        grow = left & ~prune
        if not bad[grow].any() or bad[grow].all():
            break
        part = {k: v[grow] for k, v in rows.items()}
        check = {k: v[prune] for k, v in rows.items()}
        rule = _grow(part, bad[grow], thresholds, longest)
        options = [rule[:k] for k in range(1, len(rule) + 1)]
        if not options:
            break
        rule = max(options, key=lambda r: (_worth(r, check, bad[prune])[0], -len(r)))
        if _worth(rule, check, bad[prune])[1] < precision:
            break
        rules.append(rule)
        left &= ~_holds(rule, rows)
    return rules


def with_statistics(documents: DataFrame, name: str) -> DataFrame:
    """The documents with a struct column of their text statistics."""
    return append_struct(documents, "text", name, FIELDS, text_statistics)


def _measures(stats: str) -> dict[str, Column]:
    """The measures as columns; a share of nothing is 0."""
    def field(sql: str) -> Column:
        over, _, under = sql.partition(" / ")
        column = F.col(f"{stats}.{over}").cast("double")
        return F.coalesce(column / F.nullif(F.col(f"{stats}.{under}"), F.lit(0)), F.lit(0.0)) if under else column
    return {name: field(sql) for name, sql in MEASURES.items()}


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[Rule]:
    """Rules learned from the statistics of at most ``sample`` labelled texts (label quality, 0 = low)."""
    stats = with_statistics(labelled_texts(documents, labels, "quality", sample), "stats")
    rows = stats.select("doc_id", "label", *(c.alias(n) for n, c in _measures("stats").items())).toPandas()
    rows = rows.sort_values("doc_id")
    return learn_rules({n: rows[n].to_numpy(float) for n in MEASURES}, rows["label"].to_numpy() == 0)


def judge(documents: DataFrame, rules: list[Rule], stats: str, rule: str) -> DataFrame:
    """The documents with their statistics and the first rule that rejects them (null: none does).

    A text with fewer than 20 words, or with over 30 % of its words in
    repeated 8-word windows, is rejected before any learned rule. Rows are
    judged one by one: repeated rows get the same verdict, an empty table
    stays empty, and a null text counts as an empty one.
    """
    measures = _measures(stats)
    words = F.col(f"{stats}.n_words")
    verdict = (F.when(words < 20, "fewer than 20 words")
               .when(100 * F.col(f"{stats}.n_repeat_words") > 30 * words, "repeated passages"))
    for r in rules:
        tests = [measures[c.measure] > c.threshold if c.above else measures[c.measure] <= c.threshold for c in r]
        verdict = verdict.when(F.expr("true") if not tests else _all(tests), " and ".join(c.sql() for c in r))
    return with_statistics(documents, stats).withColumn(rule, verdict)


def _all(tests: list[Column]) -> Column:
    out = tests[0]
    for test in tests[1:]:
        out = out & test
    return out


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    stats = free_name(documents, "text_statistics")
    rule = free_name(documents, "rejected_by")
    return judge(documents, fit(documents, labels), stats, rule).where(F.col(rule).isNull()).select(*documents.columns)
