"""Main text of made-up web pages."""

from __future__ import annotations

import random
import re
import time
from html import unescape

from shelfwise.llm.html_text import Node, extract_pages, match_trees, page_text, parse


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
    <header>Site</header><nav><ul><li>No</li></ul></nav><div class="ad">Buy</div>
    <article><h1>Salt &amp; sea</h1><p><b>First   line<br>goes on</b><p>Second&nbsp;one &lt;here&gt;</p><!-- <p>no</p> -->
    <aside>No</aside><div class="share-buttons">No</div><form><p>No</p></form><ul><li>One<li>Two</ul></article>
    <section id="comments"><p>No</p></section><div class="cookie-notice">No</div><footer>No</footer></body></html>"""
    assert page_text(page) == "Salt & sea\n\nFirst line goes on\n\nSecond one <here>\n\nOne\n\nTwo"


def test_broken_and_empty_markup():
    assert page_text(None) == page_text("") == page_text("<p> </p>") == ""
    assert page_text("plain text") == "plain text"
    assert page_text("<article><p>cut off in the mid") == "cut off in the mid"
    assert page_text("<article>a < b and <b>c</b>d</article>") == "a < b and cd"
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    assert page_text(deep) == "deep"


def test_template_is_what_pages_of_a_host_share(spark):
    def page(i: int, host: str) -> str:
        return (f"<html><body><div class='top'>Welcome to {host}</div><div class='box'><p>Story {i} begins</p><p>and story {i} ends</p></div>"
                f"<div class='low'>All rights reserved</div></body></html>")
    rows = [(i, f"https://{h}/{i}", page(i, h)) for h in ("a.example", "b.example") for i in range(8)]
    rows += [(50, "https://alone.example/", page(50, "alone.example")), (51, "https://a.example/n", None), (52, None, "<p>no address</p>"),
             (None, "https://b.example/1", page(1, "b.example"))]
    got = extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    texts = {(r["page_id"], r["url"]): r["text"] for r in got}
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    for i in range(8):
        assert texts[i, f"https://a.example/{i}"] == f"Story {i} begins\n\nand story {i} ends"
    assert texts[50, "https://alone.example/"].startswith("Welcome to alone.example\n\nStory 50")
    assert texts[51, "https://a.example/n"] == "" and texts[52, None] == "no address"


def test_articles_of_the_pages_table(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    got = {r["page_id"]: r["text"] for r in extract_pages(pages).collect()}
    assert len(got) == pages.select("page_id").distinct().count()
    for r in pages.where("html like '%<article>%'").collect():
        article = re.search(r"<article>(.*?)</article>", r["html"], re.S)
        if article and not re.search(r"<(script|style|aside|form|nav|div|footer|header|section)", article[1]):
            words = unescape(re.sub("<[^>]*>", " ", article[1])).split()
            assert "".join(got[r["page_id"]].split()) == "".join(words), r["page_id"]


def test_tree_matching_counts_common_nodes():
    a = parse("<div><p>x</p><ul><li>1</li><li>2</li></ul></div>").root
    b = parse("<div><ul><li>1</li><li>3</li><li>2</li></ul></div>").root
    score, pairs = match_trees(a, b)
    assert score > 5 and len(pairs) >= 6
    assert match_trees(a, a)[0] >= score


def test_class_names_do_not_discard_the_article():
    article = "<article><p>The story</p><div class='share'>No</div></article>"
    for around in ("class='content has-sidebar'", "id='page' class='nav-fixed'"):
        assert page_text(f"<body><div class='menu'>No</div><div {around}>{article}</div></body>") == "The story"
        assert page_text(f"<div {around}><p>The story</p></div>") == "The story"


def test_alignment_decides_inside_articles(spark):
    def page(i: int) -> str:
        return (f"<body class='post-{i}'><article id='post-{i}'><p>Story {i} begins</p><p>Read our guide to the harbour</p>"
                f"<div class='notice'><p>Tide {i} is high</p></div><div class='alert'><p>Sign up</p></div></article></body>")
    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(8)]
    got = extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Story {i} begins\n\nTide {i} is high" for i in range(8)}


def test_each_layout_of_a_host_has_its_template(spark):
    story = lambda i: (f"<body><div class='top'>Harbour news</div><div class='box'><p>Story {i} begins</p><p>and story {i} ends</p></div>"
                       f"<div class='low'>All rights reserved</div></body>")
    item = lambda i: (f"<body><div class='page'><section class='shop'><p>Our shop is open all day</p><h2>Boat {i}</h2><p>It has {i} sails</p></section>"
                      f"<section class='help'><p>Call us about boats</p></section></div></body>")
    odd = "<body><table><tr><td>A page unlike all others</td></tr></table><div class='low'>All rights reserved</div></body>"
    rows = [(i, f"https://a.example/{i}", (item if i % 3 else story)(i)) for i in range(24)] + [(99, "https://a.example/odd", odd)]
    got = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got.pop(99) == "A page unlike all others"
    assert got == {i: f"Boat {i}\n\nIt has {i} sails" if i % 3 else f"Story {i} begins\n\nand story {i} ends" for i in range(24)}


def plain_matching(a, b) -> int:
    """The most nodes that correspond, comparing every child with every child."""
    if a.label != b.label:
        return 0
    best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children, 1):
        for j, y in enumerate(b.children, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + plain_matching(x, y))
    return best[-1][-1] + 1


def test_tree_matching_equals_plain_matching():
    rng = random.Random(8)

    def tree(depth: int) -> Node:
        return Node(rng.randrange(2, 4), 0, 0, [tree(depth - 1) for _ in range(rng.randrange(0, 5))] if depth else [])
    for _ in range(300):
        a, b = tree(3), tree(3)
        b.label = a.label
        score, pairs = match_trees(a, b)
        assert score == len(pairs) == plain_matching(a, b)
        assert len({id(x) for x, _ in pairs}) == len({id(y) for _, y in pairs}) == len(pairs) and all(x.label == y.label for x, y in pairs)


def test_long_lists_are_aligned_in_seconds():
    page = lambda i, n: parse("<ul>" + "".join(f"<li><p>item {i} {k}</p><p>more {k * i}</p></li>" for k in range(n)) + "</ul><div><p>Imprint</p></div>").root
    began = time.monotonic()
    score, pairs = match_trees(page(1, 10_000), page(2, 9_000))
    assert score >= 5 * 9_000 and time.monotonic() - began < 20
