"""Revisits joined to the latest earlier response, against a plain search. All captures are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shelfwise.llm.revisits import canonical_url, resolve_revisits

KIND = "record_id bigint, url string, captured_at timestamp, revisit boolean, headers map<string,string>"
START = datetime(2024, 1, 1)


def test_latest_earlier_response(spark):
    chance = random.Random(9)
    rows = []
    for i in range(1500):
        url = f"https://www.site.example/{chance.randrange(12)}/?utm_source=x"
        tag = {"ETag": str(chance.randrange(2))} if chance.random() < 0.7 else None
        rows.append((i, url, START + timedelta(minutes=chance.randrange(6000)), chance.random() < 0.5, tag))
    got = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, KIND)).collect()}
    assert len(got) == sum(r[3] for r in rows)
    for i, url, at, revisit, tag in rows:
        if not revisit:
            continue
        best = max((r for r in rows if not r[3] and r[1] == url and r[2] < at), key=lambda r: (r[2], r[0]), default=None)
        assert got[i]["response_id"] == (best and best[0])
        changed = bool(best and tag and best[4] and tag != best[4])
        assert got[i]["verdict"] == ("no response" if not best else "changed" if changed else "resolved")


def test_headers_and_odd_rows(spark):
    old = {"ETag": 'W/"a"', "Content-Type": "text/html", "Date": "then"}
    rows = [(1, "http://x.example/p/", START, False, old),
            (2, "HTTPS://WWW.X.example:443/p", START + timedelta(days=40), True, {"etag": '"a"', "DATE": "now", "Server": "s", "server": "t"}),
            (3, "http://x.example/p", None, True, None), (4, None, START, True, None), (5, "http://x.example/p", START, True, None),
            (2, "HTTPS://WWW.X.example:443/p", START + timedelta(days=40), True, None)]
    got = resolve_revisits(spark.createDataFrame(rows, KIND)).collect()
    assert sorted((r["record_id"], r["verdict"]) for r in got) == [
        (2, "resolved"), (2, "resolved"), (3, "no response"), (4, "no response"), (5, "no response")]
    full = next(r for r in got if r["record_id"] == 2 and r["headers"]["date"] == "now")
    assert full["headers"] == {"etag": '"a"', "content-type": "text/html", "date": "now"}
    assert resolve_revisits(spark.createDataFrame([], KIND)).count() == 0


def test_canonical_urls(spark):
    urls = ["http://www.a.example/x/?b=2&a=1#top", "https://A.example:443/x?a=1&b=2&utm_medium=z", "https://a.example/x?a=1&b=2"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url(F.col("url")).alias("u")).distinct().collect()
    assert [r["u"] for r in rows] == ["a.example/x?a=1&b=2"]


def test_names_without_host_stay_apart(spark):
    rows = [(1, "dns:a.example", START, False, None), (2, "urn:uuid:7", START + timedelta(days=1), True, None),
            (3, "dns:a.example", START + timedelta(days=1), True, None), (4, "", START + timedelta(days=1), True, None)]
    got = {r["record_id"]: r["response_id"] for r in resolve_revisits(spark.createDataFrame(rows, KIND)).collect()}
    assert got == {2: None, 3: 1, 4: None}
