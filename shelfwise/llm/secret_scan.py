"""Secrets in texts: passwords, keys and tokens, by their known forms and by a small convolutional network.

Rules find assignments, access keys and long hexadecimal numbers. The network
reads the characters of every other run that could be a credential, together
with the text around it, and adds those it takes for secrets. It is trained on
labelled findings, in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm import words as w
from shelfwise.llm.columns import append_struct

#: Forms of known secrets. An assigned value needs eight characters; shorter ones still use up their text.
RULES = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
SHORTEST_VALUE = 8
LEARNED = "learned"
FIELDS = "findings array<struct<kind:string,start:bigint,end:bigint,score:double>>"

#: A candidate is a maximal run of these characters of at least this length with a digit in it.
SHORTEST = 12
_OUTSIDE = ~w.byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), *((ord(c), ord(c)) for c in "+/_.=-"))
_DIGITS = w.byte_set((0x30, 0x39))
_CONTINUATION = w.byte_set((0x80, 0xBF))
#: Characters that the network sees before a candidate, of it, and behind it.
BEFORE, OWN, BEHIND = 28, 40, 12
_PARTS = (0, BEFORE, BEFORE + OWN, BEFORE + OWN + BEHIND)
WIDTH, LETTER, FILTERS, HIDDEN = 5, 8, 24, 16
#: Labelled findings to learn from.
SAMPLE = 8_000


def window(text: str, start: int, end: int) -> bytes:
    """The characters around and in a candidate, each part padded to its length; others than ASCII become one."""
    parts = (text[max(start - BEFORE, 0):start].rjust(BEFORE, "\0"), text[start:min(end, start + OWN)].ljust(OWN, "\0"),
             text[end:end + BEHIND].ljust(BEHIND, "\0"))
    return "".join(parts).encode("ascii", "replace")


@dataclass
class Network:
    """Letters as short vectors, one layer of convolutions, their maximum in each part of the window, two dense layers."""

    weights: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fresh(cls, random: np.random.Generator) -> Network:
        shapes = [(128, LETTER), (WIDTH * LETTER, FILTERS), (FILTERS,), (3 * FILTERS, HIDDEN), (HIDDEN,), (HIDDEN, 1), (1,)]
        return cls([random.normal(0, np.sqrt(2 / shape[0]) if i else 0.5, shape) if len(shape) > 1 else np.zeros(shape)
                    for i, shape in enumerate(shapes)])

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        letters, conv, conv_bias, dense, dense_bias, last, last_bias = self.weights
        padded = np.pad(codes, ((0, 0), (WIDTH // 2, WIDTH // 2)))
        seen = np.lib.stride_tricks.sliding_window_view(padded, WIDTH, axis=1)
        patches = letters[seen].reshape(*codes.shape, -1)
        values = patches @ conv + conv_bias
        tops = np.stack([values[:, a:b].argmax(1) + a for a, b in zip(_PARTS, _PARTS[1:])], axis=1)
        pooled = np.take_along_axis(values, tops, 1).reshape(len(codes), -1).clip(0)
        hidden = (pooled @ dense + dense_bias).clip(0)
        return (hidden @ last + last_bias)[:, 0], (seen, patches, tops, pooled, hidden)

    def slopes(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Derivatives of the mean logistic loss by all weights."""
        letters, conv, _, dense, _, last, _ = self.weights
        margin, (seen, patches, tops, pooled, hidden) = self.forward(codes)
        error = ((1 / (1 + np.exp(-margin.clip(-30, 30))) - labels) / len(labels))[:, None]
        to_hidden = error @ last.T * (hidden > 0)
        to_top = (to_hidden @ dense.T * (pooled > 0)).reshape(len(codes), 3, FILTERS)
        row = np.arange(len(codes))[:, None, None]
        picked = patches[row, tops]                                  # text, part, filter, patch
        to_patch = to_top[..., None] * conv.T
        letter_slope = np.zeros_like(letters)
        np.add.at(letter_slope, seen[row, tops], to_patch.reshape(*to_patch.shape[:3], WIDTH, LETTER))
        return [letter_slope, np.einsum("npf,npfk->kf", to_top, picked), to_top.sum((0, 1)), pooled.T @ to_hidden, to_hidden.sum(0),
                hidden.T @ error, error.sum(0)]


def train(codes: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.004) -> Network:
    """Stochastic gradients with momentum and a step size for each weight (Adam)."""
    random = np.random.default_rng(11)
    network = Network.fresh(random)
    mean, square = ([np.zeros_like(x) for x in network.weights] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(codes))
        for at in range(0, len(order), batch):
            step += 1
            chosen = order[at:at + batch]
            for x, slope, m, s in zip(network.weights, network.slopes(codes[chosen], labels[chosen]), mean, square, strict=True):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope ** 2 - s)
                x -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return network


def calibrate(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into chances, by Newton steps; two made-up opposite cases keep them finite."""
    x = np.column_stack((np.append(margin, [0, 0]), np.ones(len(margin) + 2)))
    y, fit = np.append(labels, [0, 1]), np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-(x @ fit).clip(-30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        fit = fit - np.linalg.solve(curve, x.T @ (chance - y) + 1e-3 * (fit - [1, 0]))
    return float(fit[0]), float(fit[1])


@dataclass
class Detector:
    """The network, its calibration, and the chance from which a candidate counts as a secret."""

    network: Network | None = None
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 2.0

    def chances(self, windows: list[bytes]) -> np.ndarray:
        """Chance that each window shows a secret; without a trained network, none does."""
        out = np.zeros(len(windows))
        if self.network is not None:
            codes = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, _PARTS[-1])
            for at in range(0, len(codes), 256):
                margin = self.network.forward(codes[at:at + 256])[0]
                out[at:at + 256] = 1 / (1 + np.exp(-(self.slope * margin + self.offset).clip(-30, 30)))
        return out

    def __call__(self, texts: pa.Array) -> list:
        spots, windows = [], []                                      # text, start, kind, end
        for i, (text, others) in enumerate(zip(texts.to_pylist(), _candidates(texts), strict=True)):
            if not text:
                continue
            found = list(by_rules(text))
            for start, rank, end, a, b in found:
                spots.append((i, start, rank, end))
                windows.append(window(text, a, b))
            for start, end in others:
                if not any(a < end and start < b for a, _, b, _, _ in found):
                    spots.append((i, start, len(RULES), end))
                    windows.append(window(text, start, end))
        rows = sorted((*spot, chance) for spot, chance in zip(spots, self.chances(windows).tolist(), strict=True)
                      if spot[2] < len(RULES) or chance >= self.threshold)
        names = [*RULES, LEARNED]
        columns = [pa.array([names[r[2]] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64()),
                   pa.array([r[3] for r in rows], pa.int64()), pa.array([r[4] for r in rows], pa.float64())]
        ends = np.searchsorted([r[0] for r in rows], np.arange(len(texts) + 1))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["kind", "start", "end", "score"]))]


def by_rules(text: str) -> Iterator[tuple[int, int, int, int, int]]:
    """Start, rank of the kind and end of every match of the rules, and the place of the credential itself."""
    for rank, (kind, form) in enumerate(RULES.items()):
        for match in form.finditer(text):
            a, b = match.span(2 if kind == "assign" else 0)
            if b - a >= SHORTEST_VALUE:
                yield match.start(), rank, match.end(), a, b


def _candidates(texts: pa.Array) -> list[list[tuple[int, int]]]:
    """Start and end, in characters, of every candidate of each text."""
    out: list[list[tuple[int, int]]] = []
    for data, cuts in w.slices(texts):
        starts, ends = w.runs(data, cuts, _OUTSIDE)
        long = ends - starts >= SHORTEST
        starts, ends = starts[long], ends[long]
        digits, chars = (np.concatenate(([0], np.cumsum(flags, dtype=np.int64))) for flags in (_DIGITS[data], ~_CONTINUATION[data]))
        some = digits[ends] > digits[starts]
        starts, ends = starts[some], ends[some]
        text_of = np.searchsorted(cuts, starts, "right") - 1
        first = chars[cuts[text_of]]
        found: list[list[tuple[int, int]]] = [[] for _ in cuts[1:]]
        for i, a, b in zip(text_of.tolist(), (chars[starts] - first).tolist(), (chars[ends] - first).tolist(), strict=True):
            found[i].append((a, b))
        out += found
    return out


def fit(findings: DataFrame, recall: float = 0.98, sample: int = SAMPLE) -> Detector:
    """A detector from labelled findings: columns text, start, end (in characters) and label (1 = secret).

    At most ``sample`` findings teach, those whose content hashes lowest. Four
    fifths train the network; the others calibrate it and set the threshold:
    a chance of one half, or less if only that finds ``recall`` of their
    secrets. Findings of only one label teach nothing: the detector then adds
    nothing to the rules.
    """
    def windows(texts: pa.Array) -> list:
        rows = texts.to_pylist()
        return [pa.array([window(r["text"], r["start"], r["end"]) for r in rows], pa.binary())]

    usable = findings.where("text is not null and start >= 0 and end > start and label in (0, 1)")
    chosen = (usable.select(F.struct("text", "start", "end").alias("spot"), F.col("label").cast("int").alias("label"))
              .withColumn("order", F.xxhash64("spot", "label")).orderBy("order", "label").limit(sample))
    rows = append_struct(chosen, "spot", "seen", "codes binary", windows).select("label", "order", "seen.codes").toArrow().sort_by("order")
    labels = rows["label"].to_numpy().astype(float)
    codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint8).reshape(-1, _PARTS[-1])
    held = np.arange(len(labels)) % 5 == 0
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        return Detector()
    network = train(codes[~held], labels[~held])
    slope, offset = calibrate(network.forward(codes[held])[0], labels[held])
    detector = Detector(network, slope, offset)
    secrets = np.sort(detector.chances(rows["codes"].filter(pa.array(held & (labels == 1))).to_pylist()))
    detector.threshold = min(0.5, float(secrets[int((1 - recall) * len(secrets))]))
    return detector


def scan_secrets(documents: DataFrame, detector: Detector, name: str = "secrets") -> DataFrame:
    """The documents with a struct column: findings, an array of kind, start, end and score.

    Places count characters from 0, the end is exclusive. Findings are ordered
    by start, then by kind (the rules in their order, then ``learned``). Rules
    of one kind do not overlap, and learned findings overlap no rule's. Null
    and empty texts have no findings.
    """
    return append_struct(documents, "text", name, FIELDS, detector)


def summary(scanned: DataFrame, name: str = "secrets") -> DataFrame:
    """Per document: how often each rule matched, a digest of the rules' findings, and all findings as text."""
    findings = F.col(f"{name}.findings")
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    count = lambda kind: F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return scanned.select("doc_id", *(count(kind) for kind in RULES),
                          F.sha2(listed(F.filter(findings, lambda f: f["kind"] != LEARNED)), 256).alias("base_sha256"),
                          listed(findings).alias("spans"))
