"""Findings in made-up texts, and the network against plain loops and numeric slopes. No credential here is real."""

from __future__ import annotations

import hashlib
import random
import string

import numpy as np
import pytest

from shelfwise.llm import secret_scan

HEX = "0123456789abcdef" * 2


@pytest.mark.parametrize(("text", "want"), [
    ('my token = "abcd1234" ok', ["assign:3:20"]),
    ("PASSWORD:hunter22 and passwd =short", ["assign:0:17"]),
    ("token: secret: abcdefgh", []),                                 # the short match uses up the second name
    ("token: x, secret=abcdefgh", ["assign:10:25"]),
    ("api_key='A/b+c=d-e_.f' apikey=12345678", ["assign:0:21", "assign:23:38"]),
    ("tokÅen=abcdefgh ſecret=abcdefgh", []),               # other scripts' k and s are no letters of the names
    ("é AKIA0123456789AB", ["access:2:18"]),
    ("AKIA0123456789a AKIA01", []),
    (f"secret={HEX}", ["assign:0:39", "hex:7:39"]),
    (f"é\U0001f600{HEX}F{HEX[:31]}", ["hex:2:34"]),
    (HEX.upper(), []), ("a" * 40, ["hex:0:40"]), ("", []), (None, []),
])
def test_rules(spark, text, want):
    row = secret_scan.summary(secret_scan.scan_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string"), secret_scan.Detector())).first()
    assert row.spans == ",".join(want)
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex")]


def test_slopes_equal_differences():
    rng = np.random.default_rng(1)
    codes, labels = rng.integers(0, 128, (5, secret_scan._PARTS[-1])).astype(np.uint8), np.array([1.0, 0, 1, 0, 1])
    network = secret_scan.Network.fresh(rng)

    def loss():
        margin = network.forward(codes)[0]
        return float(np.mean(np.log1p(np.exp(margin)) - labels * margin))

    for weights, slope in zip(network.weights, network.slopes(codes, labels), strict=True):
        spot = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weights[spot] += 1e-6
        above = loss()
        weights[spot] -= 2e-6
        below = loss()
        weights[spot] += 1e-6
        assert np.isclose((above - below) / 2e-6, slope[spot], rtol=1e-3, atol=1e-7)


@pytest.fixture(scope="module")
def detector(spark):
    """Learned from made-up findings: mixed letters and digits after "key", or plain numbers after "order"."""
    rng = random.Random(0)
    make = lambda k: ("key ", "".join(rng.choices(string.ascii_letters + string.digits, k=24)) + "7") if k else ("order ", "".join(rng.choices(string.digits, k=16)))
    rows = []
    for i in range(1500):
        name, value = make(i % 2)
        rows.append((f"some words {name}{value} and more", 11 + len(name), 11 + len(name) + len(value), i % 2))
    return secret_scan.fit(spark.createDataFrame(rows, "text string, start int, end int, label int"))


def test_learned_findings(spark, detector, odd_texts):
    clashing = spark.createDataFrame([(1, "a key xK3vQ9tLpZ2mWc8RbN5yHd7f here", "x"), (2, "an order 4929108446945250 here", "x")], "doc_id int, text string, findings string")
    rows = {r.doc_id: r for r in secret_scan.scan_secrets(clashing, detector).collect()}
    assert [(f.kind, f.start, f.end) for f in rows[1].secrets.findings] == [("learned", 6, 30)] and rows[1].findings == "x"
    assert rows[2].secrets.findings == []
    assert secret_scan.scan_secrets(odd_texts, detector).count() == odd_texts.count()


def test_candidates_end_with_their_text():
    import pyarrow as pa
    texts = ["é ab1234567890", "ab1234567890cd", None, "", "abcdefghijklmnop x1234567890/=é1", "9" * 30]
    assert secret_scan._candidates(pa.array(texts)) == [[(2, 14)], [(0, 14)], [], [], [(17, 30)], [(0, 30)]]


def test_one_label_teaches_nothing(spark):
    rows = spark.createDataFrame([("token abcdefgh12345", 6, 19, 1)] * 20, "text string, start int, end int, label int")
    assert secret_scan.fit(rows).network is None
