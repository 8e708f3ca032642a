"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. Their DOM trees are aligned with a
reference page of their layout by simple tree matching: text that stays the same
from page to page belongs to the template, inside articles too, and text that
varies is a slot with content. Tags add what alignment cannot see: menus and
footers are template even if they vary, and a page's article is its content.
Class names count only until the alignment shows a slot.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from shelfwise.llm.columns import written

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.S)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
                   "h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup, or not text to read.
RAW = frozenset("script style noscript template textarea title iframe svg math object canvas audio video".split())
TEMPLATE_TAGS = frozenset("head nav footer aside form menu dialog button select".split())
TEMPLATE_WORDS = frozenset("ad ads advert adverts advertisement sponsored banner nav navbar navigation menu breadcrumb breadcrumbs sidebar footer "
                           "cookie cookies consent notice popup modal newsletter subscribe share social comment comments related promo login "
                           "contentinfo complementary search alert".split())
#: What closes an open paragraph or list item that has no end tag.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
#: Elements nested deeper belong to the last one that is not.
DEEPEST = 200


@dataclass
class Node:
    """An element with its children; a leaf may hold one block of text. Its path is negative where class names speak of template."""

    label: int
    path: int
    text: int = 0
    children: list[Node] = field(default_factory=list)

    @cached_property
    def shape(self) -> int:
        """Equal for trees of the same elements, whatever their texts."""
        return hash((self.label, *[x.shape for x in self.children]))

    @cached_property
    def whole(self) -> int:
        """Equal for trees of the same elements and texts."""
        return hash((self.label, self.text, *[x.whole for x in self.children]))

    def nodes(self) -> Iterator[Node]:
        yield self
        for x in self.children:
            yield from x.nodes()


@dataclass
class Page:
    """The text blocks in page order (text, in an article, key of text and place, path), and the tree of all of them."""

    blocks: list[tuple[str, bool, int, int]]
    root: Node
    has_article: bool


def parse(source: str) -> Page:
    """Reads markup as browsers do where it matters: missing end tags, raw elements, cut-off pages."""
    blocks: list[tuple[str, bool, int, int]] = []
    root = Node(0, 0)
    # tag, template by tag, template by class names, in an article, nearest node
    stack: list[tuple[str, bool, bool, bool, Node]] = [("", False, False, False, root)]
    parts: list[str] = []
    has_article, at = False, 0

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            _, template, named, article, node = stack[-1]
            if text and not template:
                key = zlib.crc32(text.encode("utf-8", "replace"), node.path) + 1
                path = -node.path - 1 if named else node.path
                blocks.append((text, article, key, path))
                node.children.append(Node(1, path, key))

    while True:
        tag = _TAG.search(source, at)
        if not stack[-1][1]:
            parts.append(source[at:tag.start() if tag else len(source)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            flush()
        elif name in ("br", "td", "th") and not stack[-1][1]:
            parts.append(" ")
        if tag[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    flush() if stack[k][1:3] != stack[k - 1][1:3] else None
                    del stack[k:]
                    break
                if name not in BLOCKS and stack[k][0] in BLOCKS:
                    break
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if name in VOID or tag[3].endswith("/") and name not in BLOCKS:
            continue
        if name in BLOCKS:
            closing = _CLOSES.get(name, set()) | {"p"}
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in closing:
                    del stack[k:]
                    break
                if stack[k][0] in BLOCKS:
                    break
        _, template, named, article, node = stack[-1]
        marks = " ".join(m[2] or m[3] or m[4] or "" for m in _MARKS.finditer(tag[3])) if tag[3] else ""
        said = {x.lower() for x in _WORD.findall(marks)}
        template = template or name in TEMPLATE_TAGS or not article and name == "header"
        says_template = bool(said & TEMPLATE_WORDS) or not article and "header" in said
        if name in ("article", "main") or "main" in said and name in BLOCKS and not says_template:
            # what stands around an article says nothing about it
            named = named and (article or says_template)
            article = article or not template
            has_article = has_article or article and not named
        elif name not in ("html", "body"):
            named = named or says_template
        if (template, named) != stack[-1][1:3]:
            flush()
        if name in BLOCKS and name not in ("html", "body") and not template and len(stack) < DEEPEST:
            label = zlib.crc32(f"{name} {_NUMBER.sub('', marks)}".encode("utf-8", "replace"))
            node.children.append(child := Node(label, zlib.crc32(label.to_bytes(4, "little"), node.path)))
            node = child
        stack.append((name, template, named, article, node))
    flush()
    return Page(blocks, root, has_article)


def layout(root: Node) -> int:
    """Equal for pages with the same kinds of elements, however many, on the first level that has several nodes."""
    while len(root.children) == 1:
        root = root.children[0]
    return zlib.crc32(b"".join(x.to_bytes(4, "little") for x in sorted({x.label for x in root.children})))


def match_trees(a: Node, b: Node, known: dict[tuple[int, int], float] | None = None) -> tuple[float, list[tuple[Node, Node]]]:
    """Simple tree matching: the most nodes of two trees that correspond in order, level by level.

    Equal text counts half a node more, so that it lines up with itself. Equal
    children at both ends are paired at once. How well two others correspond is
    worked out once for each pair of shapes (``known``), so a list of many like
    items costs little more than one of them.
    """
    if a.label != b.label:
        return 0.0, []
    if a.whole == b.whole:
        pairs = list(zip(a.nodes(), b.nodes(), strict=True))
        return sum(1.5 if x.text else 1.0 for x, _ in pairs), pairs
    if not a.children or not b.children:
        return 1.0, [(a, b)]
    known = {} if known is None else known
    mine, other = a.children, b.children
    most = min(len(mine), len(other))
    head = next((k for k in range(most) if mine[k].whole != other[k].whole), most)
    tail = next((k for k in range(most - head) if mine[-k - 1].whole != other[-k - 1].whole), most - head)
    ends = [(k, k) for k in range(head)] + [(len(mine) - k, len(other) - k) for k in range(tail, 0, -1)]
    rows, columns = mine[head:len(mine) - tail], other[head:len(other) - tail]
    score, matched = 1.0, [(a, b)]
    for i, j in sorted(ends + [(i + head, j + head) for i, j in _aligned(rows, columns, known)]):
        worth, pairs = match_trees(mine[i], other[j], known)
        score += worth
        matched += pairs
    known[a.shape, b.shape] = score
    return score, matched


def _aligned(rows: list[Node], columns: list[Node], known: dict[tuple[int, int], float]) -> list[tuple[int, int]]:
    """Places of the siblings that correspond, in order, so that their worth is greatest."""
    if not rows or not columns:
        return []
    shapes = {y.shape: y for y in columns}
    place = {shape: k for k, shape in enumerate(shapes)}
    kind, wholes = np.array([place[y.shape] for y in columns]), np.array([y.whole for y in columns])
    worth: dict[int, np.ndarray] = {}
    best = np.zeros(len(columns) + 1)
    above, before = [], []                                           # a bit for each place: is the best the same without this row, or column
    for x in rows:
        if x.shape not in worth:
            for shape, y in shapes.items():
                if (x.shape, shape) not in known:
                    known[x.shape, shape] = match_trees(x, y, known)[0]
            worth[x.shape] = np.array([known[x.shape, shape] for shape in shapes])[kind]
        value = worth[x.shape] + 0.5 * (wholes == x.whole)
        now = np.concatenate(([0.0], np.maximum.accumulate(np.maximum(best[1:], best[:-1] + value))))
        above.append(np.packbits(now == best))
        before.append(np.packbits(np.concatenate(([True], now[1:] == now[:-1]))))
        best = now
    pairs, i, j = [], len(rows), len(columns)
    while i and j:
        bit = 7 - (j & 7)
        if above[i - 1][j >> 3] >> bit & 1:
            i -= 1
        elif before[i - 1][j >> 3] >> bit & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def _flat(root: Node) -> tuple[list[int], list[int], list[int], list[int]]:
    """Depth, label, path and text of the nodes in page order; an element with one block of text alone is one node."""
    out: tuple[list[int], list[int], list[int], list[int]] = ([], [], [], [])
    todo = [(root, 0)]
    while todo:
        node, depth = todo.pop()
        if len(node.children) == 1 and node.children[0].text:
            node = Node(node.label, node.children[0].path, node.children[0].text)
        for values, x in zip(out, (depth, node.label, node.path, node.text), strict=True):
            values.append(x)
        todo += [(x, depth + 1) for x in reversed(node.children)]
    return out


def _tree(depth: list[int], label: list[int], path: list[int], text: list[int]) -> Node:
    line: list[Node] = []
    for d, *values in zip(depth, label, path, text, strict=True):
        node = Node(*values)
        del line[d:]
        if line:
            line[-1].children.append(node)
        line.append(node)
    return line[0]


_OUTLINE = "depth array<bigint>, label array<bigint>, path array<bigint>, text array<bigint>"


def large_hosts(pages: DataFrame) -> DataFrame:
    """Hosts with over a thousandth of all pages: fewer than a thousand, however many pages there are."""
    total = pages.agg(F.count("*")).scalar()
    return pages.where("host is not null").groupBy("host").count().where(1000 * F.col("count") > total).select("host")


def _with_value_of_host(pages: DataFrame, values: DataFrame, large: DataFrame) -> DataFrame:
    """The pages with their host's value (column value, else null).

    Large hosts' values are broadcast. Their pages, and those without a host,
    are spread over all tasks, so that no task gets a whole large host.
    """
    first = large.join(values, "host", "left").select("host", F.col("value").alias("first"), F.lit(True).alias("large"))
    place = F.when(F.col("large") | F.col("host").isNull(), F.concat(F.lit("\n"), F.monotonically_increasing_id())).otherwise(F.col("host"))
    return (pages.join(F.broadcast(first), "host", "left").withColumn("place", place)
            .join(values.select(F.col("host").alias("place"), "value"), "place", "left")
            .withColumn("value", F.coalesce("first", "value")).drop("first", "large", "place"))


def learn_wrappers(pages: DataFrame, large: DataFrame, pages_needed: int = 3) -> DataFrame:
    """Columns host and value: the text blocks that are the same on the host's pages, and the negative paths whose text varies.

    Every page is aligned with a reference page of its layout, if a tenth of
    the host's pages have that layout, else with one of the host. A block counts
    as template if at least ``pages_needed`` pages with other text besides have
    it in the same place, and nine tenths of all pages that have the place. The
    same numbers of pages with differing text make a slot of a path that class
    names call template.
    """
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [parse(x.as_py()).root for x in batch.column(2)]
            rows = [_flat(x) for x in roots]
            arrays = [pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in range(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([layout(x) for x in roots], pa.int64()),
                                              pa.StructArray.from_arrays(arrays, ["depth", "label", "path", "text"])],
                                             ["host", "page", "layout", "outline"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, places, same = [], [], []
            for row in batch.to_pylist():
                mine, other = (_tree(**row[k]) for k in ("outline", "reference"))
                if row["outline"]["text"] == row["reference"]["text"]:
                    continue
                for a, b in match_trees(mine, other)[1]:
                    if b.text:
                        hosts.append(row["host"])
                        places.append(b.text)
                        same.append(int(a.text == b.text))
                        if b.path < 0:
                            hosts.append(row["host"])
                            places.append(b.path)
                            same.append(int(a.text != b.text))
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(places, pa.int64()), pa.array(same, pa.int64())],
                                             ["host", "place", "same"])

    outlines = written(pages.where("html is not null and host is not null").select("host", F.xxhash64("url", "html").alias("page"), "html")
                       .mapInArrow(outline, f"host string, page bigint, layout bigint, outline struct<{_OUTLINE.replace(' array', ': array')}>")
                       .where("exists(outline.text, t -> t <> 0)"), "page_outlines")
    layouts = outlines.groupBy("host", "layout").agg(F.min_by("outline", "page").alias("outline"), F.min("page").alias("page"), F.count("*").alias("pages"))
    hosts = layouts.groupBy("host").agg(F.min_by("outline", "page").alias("outline"), F.sum("pages").alias("all")).where("all > 1")
    common = (layouts.join(hosts.select("host", "all"), "host")
              .where((F.col("pages") > pages_needed) & (10 * F.col("pages") >= F.col("all"))).select("host", "layout", "outline"))
    # at most eleven outlines for each host; -1 is no layout
    references = (common.unionByName(hosts.select("host", F.lit(-1).cast("bigint").alias("layout"), "outline"))
                  .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("layout", "outline"))).alias("value")))
    return (_with_value_of_host(outlines, references, large).where("value is not null")
            .select("host", "outline", F.coalesce(F.try_element_at("value", F.col("layout")), F.try_element_at("value", F.lit(-1).cast("bigint"))).alias("reference"))
            .mapInArrow(align, "host string, place bigint, same bigint")
            .groupBy("host", "place").agg(F.sum("same").alias("same"), F.count("*").alias("all"))
            .where((F.col("same") >= pages_needed) & (10 * F.col("same") >= 9 * F.col("all")))
            .groupBy("host").agg(F.collect_set("place").alias("value")))


def page_text(source: str | None, template: frozenset[int] | set[int] = frozenset()) -> str:
    """Blocks of the page's article, or without one of the whole page, that are no template, two line feeds apart.

    Class names alone never leave a page without text.
    """
    page = parse(source or "")
    blocks = [(text, path) for text, article, key, path in page.blocks if (article or not page.has_article) and key not in template]
    return "\n\n".join([text for text, path in blocks if path >= 0 or path in template] or [text for text, _ in blocks])


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (empty if the page has none), n_chars.

    Null and empty pages have empty text. Pages without a host, or alone on
    theirs, are read without a template. Repeated rows are no evidence for a
    template and keep a row each.
    """
    hosted = pages.select("page_id", "url", "html", F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)).alias("host"))
    large = large_hosts(hosted)
    wrappers = learn_wrappers(hosted, large)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(source.as_py(), set(template.as_py() or ())) for source, template in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    joined = _with_value_of_host(hosted, wrappers, large).select("page_id", "url", "html", "value")
    return joined.mapInArrow(read, T.StructType([*joined.schema.fields[:2], *T.StructType.fromDDL("text string, n_chars bigint")]))
