"""Main text of web pages: markup rules, and differencing against the page with the nearest URL.

Lines that a page shares with its neighbour on the same host, in the same order, belong to the
site's template and are deleted, unless they stand in the page's article. Menus and notices that
differ from page to page survive that; the markup around them tells them apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.frames import map_arrow, written
from rivulet.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table title tr ul".split())
TEMPLATE_TAGS = set("aside button dialog footer form head header iframe menu nav noscript object script select style svg template title".split())
# words in a class, id or role that mark an element as no part of the text
TEMPLATE_NAMES = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe widget".split())
NAMED_FREELY = set("body h1 h2 h3 h4 h5 h6 html main".split())
# an opening tag ends an open element of the same kind, up to the given containers
ENDED_BY = {"li": ("li", {"ul", "ol", "menu"}), "tr": ("tr", {"table"}), "option": ("option", {"select"}), "dt": ("dd", {"dl"}), "dd": ("dt", {"dl"})}
CONTAINERS = set("article aside blockquote body dd div footer form header li main nav section table td".split())
URL = re.compile(r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)([^?#]*)", re.I)
WHOLE_TABLE = 1 << 28


class _PageLines(HTMLParser):
    """Collects text lines with the place they have in the page: 2 article, 1 main, 0 else, -1 template."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("", 0)]
        self.held: list[str] = []
        self.lines: list[tuple[str, int]] = []

    def end_line(self):
        text = " ".join("".join(self.held).split())
        self.held = []
        if text:
            self.lines.append((text, self.open[-1][1]))

    def leave(self, tag: str, within: set[str] = frozenset()):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
            self.leave("p", CONTAINERS)
            if tag in ENDED_BY:
                for name in {tag, ENDED_BY[tag][0]}:
                    self.leave(name, ENDED_BY[tag][1])
        elif tag in ("br", "td", "th"):
            self.held.append(" ")
        if tag in VOID:
            return
        if tag == "body":
            self.leave("head")
        place = self.open[-1][1]
        if place >= 0:
            values = dict(attrs)
            names = set(re.split(r"[^a-z]+", " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower()))
            if tag == "article":
                place = -1 if names & {"comment", "comments"} else 2
            elif tag in TEMPLATE_TAGS or tag not in NAMED_FREELY and names & TEMPLATE_NAMES:
                place = -1
            elif tag == "main" or "main" in (values.get("role") or ""):
                place = max(place, 1)
        if place != self.open[-1][1] and tag not in BLOCKS:
            self.end_line()
        self.open.append((tag, place))

    def handle_endtag(self, tag):
        before = self.open[-1][1]
        if tag in BLOCKS:
            self.end_line()
        elif before < 0:
            self.end_line()
        self.leave(tag, () if tag in BLOCKS else CONTAINERS)

    def handle_data(self, data):
        self.held.append(data)


def page_lines(html: str) -> list[tuple[str, int]]:
    """Text lines of a page (one per block, white space collapsed) and their places."""
    parser = _PageLines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``b`` of a longest common subsequence of ``a`` and ``b``.

    One row of the comparison table is one long integer, a bit per element of ``b``. Tables too
    large to keep are halved first.
    """
    low = 0
    while low < min(len(a), len(b)) and a[low] == b[low]:
        low += 1
    high = 0
    while high < min(len(a), len(b)) - low and a[-1 - high] == b[-1 - high]:
        high += 1
    head, tail = list(range(low)), list(range(len(b) - high, len(b)))
    a, b = a[low:len(a) - high], b[low:len(b) - high]
    if not a or not b:
        return head + tail

    def rows(left: list[int], right: list[int]) -> Iterator[int]:
        places: dict[int, int] = {}
        for j, x in enumerate(right):
            places[x] = places.get(x, 0) | 1 << j
        full = row = (1 << len(right)) - 1
        for x in left:
            hit = row & places.get(x, 0)
            row = ((row + hit) | (row - hit)) & full
            yield row

    def lengths(left: list[int], right: list[int]) -> np.ndarray:
        *_, last = rows(left, right)
        bits = np.unpackbits(np.frombuffer(last.to_bytes(len(right) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(right)]
        return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])

    if len(a) > 1 and len(a) * len(b) > WHOLE_TABLE:
        half = len(a) // 2
        cut = int((lengths(a[:half], b) + lengths(a[half:][::-1], b[::-1])[::-1]).argmax())
        found = common_lines(a[:half], b[:cut]) + [cut + j for j in common_lines(a[half:], b[cut:])]
        return head + [low + j for j in found] + tail
    table, found, i, j = list(rows(a, b)), [], len(a) - 1, len(b) - 1
    while i >= 0 and j >= 0:
        if table[i] >> j & 1:
            j -= 1
        elif a[i] == b[j]:
            found.append(low + j)
            i, j = i - 1, j - 1
        else:
            i -= 1
    return head + found[::-1] + tail


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.list_(pa.struct([("text", pa.string()), ("line", pa.int64()), ("place", pa.int32())]))
    for batch in batches:
        for low in range(0, len(batch), 500):
            hosts, paths, lines = [], [], []
            for url, html in zip(*(batch.column(i)[low:low + 500].to_pylist() for i in (1, 2))):
                parts = URL.match(url or "")
                hosts.append(parts[1].lower() if parts else None)
                paths.append(parts[2] if parts else None)
                lines.append([{"text": text if place >= 0 else None, "line": xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63), "place": place} for text, place in page_lines(html or "")])
            yield pa.record_batch({"page_id": batch.column(0)[low:low + 500], "url": batch.column(1)[low:low + 500], "host": pa.array(hosts, pa.string()), "path": pa.array(paths, pa.string()), "lines": pa.array(lines, kinds)})


def _shared_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each page with the one before it, a host's first page with the one after.

    The first and last page of a partition also come out with their lines (``edge`` 0 and 1), to be
    compared across partitions by the same function.
    """
    kinds = pa.schema([("page_id", pa.int64()), ("shared", pa.list_(pa.int64())), ("edge", pa.int32()), ("host", pa.string()), ("path", pa.string()), ("lines", pa.list_(pa.int64())), ("alone", pa.bool_())])
    before, out = None, []

    def edge(row: dict, side: int) -> dict:
        return {**row, "edge": side, "shared": None}

    for batch in batches:
        for row in batch.to_pylist():
            again = row.get("edge") is not None
            first_of_host = before is None or before["host"] != row["host"]
            if not again:
                row["alone"] = first_of_host
                if before is None:
                    out.append(edge(row, 0))
            if not first_of_host and (not again or (before["edge"], row["edge"]) == (1, 0)):
                shared = [row["lines"][j] for j in common_lines(before["lines"], row["lines"])]
                for page in [row] + [before] * before["alone"]:
                    out.append({"page_id": page["page_id"], "shared": shared})
                row["alone"] = False
            before = row
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, kinds)
                out = []
    if before is not None and before.get("edge") is None:
        out.append(edge(before, 1))
    yield pa.RecordBatch.from_pylist(out, kinds)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page, as ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    ``pages`` has ``page_id`` (unique, not null), ``url`` and ``html``; other columns are ignored.
    The text is that of the page's articles, else of its main element, else of its body, the last two
    without the lines shared with the neighbouring URL; blocks are joined by a line feed. A page that
    shares all these lines is a copy and keeps them. Null and empty pages give an empty text, pages without a
    readable URL are judged by their markup alone.
    """
    parsed = written(map_arrow(pages.select("page_id", "url", "html"), _parse, "page_id long, url string, host string, path string, lines array<struct<text string, line long, place int>>"), "pages")
    # every line outside articles takes part in the comparison
    outside = parsed.where("host IS NOT NULL").select("page_id", "host", "path", F.expr("transform(filter(lines, l -> l.place < 2), l -> l.line)").alias("lines"))
    order = ["host", "path", "page_id"]
    schema = "page_id long, shared array<long>, edge int, host string, path string, lines array<long>, alone boolean"
    inner = written(map_arrow(outside.repartitionByRange(*order).sortWithinPartitions(*order), _shared_lines, schema), "neighbours")
    edges = inner.where("edge IS NOT NULL").repartition(1).sortWithinPartitions(*order, "edge")
    pairs = inner.unionByName(map_arrow(edges, _shared_lines, schema)).where("size(shared) > 0")
    shared = pairs.groupBy("page_id").agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared"))
    text = F.expr("""array_join(transform(if(best = 2 OR size(own) = 0, filter(lines, l -> l.place = best), own), l -> l.text), '\n')""")
    best = F.coalesce(F.array_max(F.expr("transform(lines, l -> l.place)")), F.lit(0))
    return (parsed.join(shared, "page_id", "left").withColumn("best", F.greatest(best, F.lit(0)))
            .withColumn("own", F.expr("filter(lines, l -> l.place = best AND NOT coalesce(array_contains(shared, l.line), false))"))
            .select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of a data folder."""
    return extract_main_text(read_table(spark, folder, "pages"))
