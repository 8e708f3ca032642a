"""Licence scans against plain search for the naming phrases, and known notices."""

from __future__ import annotations

import re

from shelfwise.llm.licenses import PHRASES, TEMPLATES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_scan(text: str | None) -> tuple:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_equal_plain_search(documents, odd_texts):
    rows = documents.select("doc_id", "text").unionAll(odd_texts.selectExpr("-doc_id", "text"))
    texts = {r["doc_id"]: r["text"] for r in rows.collect()}
    got = scan_licenses(rows).collect()
    assert len(got) == rows.count()
    for r in got:
        assert tuple(r)[1:6] == plain_scan(texts[r["doc_id"]])
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])


def test_notices_are_found_inside_other_text_and_need_their_phrases(spark):
    around = "some words that stand before and after the notice in this file "
    rows = [(i, around * 5 + t.text + " " + around * 5) for i, t in enumerate(TEMPLATES)]
    rows += [(100, around + "permission to copy this software for any purpose is not granted to the public"),
             (101, " ".join(sorted(" ".join(t.text for t in TEMPLATES).split())))]
    got = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i, template in enumerate(TEMPLATES):
        assert template.label in got[i]["labels"].split(","), template
    assert got[100]["labels"] == "" and got[101]["labels"] == ""


def test_gpl_file_notices_name_their_version(spark):
    notice = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
              "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    rows = [(2, notice.format("", 2)), (3, notice.format("", 3)), (4, notice.format("Lesser ", 3))]
    got = {r["doc_id"]: r["labels"].split(",") for r in scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert "gpl-2.0" in got[2] and "gpl-3.0" not in got[2]
    assert "gpl-3.0" in got[3] and "gpl-2.0" not in got[3]
    assert not {"gpl-2.0", "gpl-3.0"} & set(got[4])


def test_full_texts_are_not_labelled_with_the_licences_they_mention(spark):
    filler = "and so the terms of this document go on for a while "
    second = ('"Secondary License" means either the GNU General Public License, Version 2.0, the GNU Lesser General Public License, Version 2.1, '
              "the GNU Affero General Public License, Version 3.0, or any later versions of those licenses.")
    mozilla = ('Mozilla Public License Version 2.0\n====\n1. Definitions\n1.1. "Contributor" means each individual or legal entity that creates, '
               "contributes to the creation of, or owns Covered Software.\n" + filler * 20 + second)
    lesser = ("GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\nCopyright (C) 2007 Free Software Foundation, Inc.\n" + filler * 3 +
              "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public "
              'License. The "GNU GPL" refers to version 3 of the GNU General Public License.')
    general = "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n" + filler * 30 + "licensed under version 3 of the GNU Affero General Public License"
    zero = ("Creative Commons Legal Code\nCC0 1.0 Universal\nStatement of Purpose\nThe laws of most jurisdictions throughout the world automatically "
            "confer exclusive Copyright and Related Rights (defined below) upon the creator")
    notice = "\nParts of it are licensed under the Apache License, Version 2.0."
    rows = [(1, mozilla), (2, lesser), (3, general), (4, zero), (5, mozilla + filler * 300 + notice), (6, mozilla + "\n" + general)]
    got = {r["doc_id"]: set(r["labels"].split(",")) - {"gpl", "apache"}
           for r in scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [got[i] for i in range(1, 7)] == [{"mpl-2.0"}, {"lgpl"}, {"gpl-3.0"}, {"cc0-1.0"}, {"mpl-2.0", "apache-2.0"}, {"mpl-2.0", "gpl-3.0"}]
