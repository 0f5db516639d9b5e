"""Main-text extraction with a site style tree.

The pages of one host are merged into a tree of page elements, told apart by
tag, class and id. Each element gets an importance from the entropy of its
presentation (the sequences of child elements seen in it) and of its content
(the texts seen in it) over the host's pages: what looks and reads the same
everywhere is template, what differs is content. Copies of a page count once,
or they would make its text look like template.

On a page, this joins two other signs in one score: the share of the page's
text that the element holds, and markup that names a role (``nav``, ``article``,
``class="cookie-notice"``). Branches with a score below zero are removed, and
the text of the rest is returned. An element that merely repeats stays if it
holds text of importance; one that is named like furniture but holds the main
part (``class="has-sidebar"``, a form around the page) is not furniture.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from html.parser import HTMLParser
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.lineage import Intermediates

#: Mean entropy (0 to 1) below which an element counts as repeated, the more the lower it is.
REPEATED = 0.3
#: Points of an element that does not repeat; one that is the same on all of many pages gets -1.
VARIED = 0.2
#: Points of an element that holds all text of its page. Text in links counts a tenth.
WHOLE_TEXT = 0.9
#: Points by markup: parts that hold other things than the article, parts of the layout, the main part by its names or its tag.
OTHER, LAYOUT, NAMED_MAIN, MAIN = -1.5, -1.0, 0.5, 1.0

#: Tags without text that a reader sees as such.
HIDDEN_TAGS = set("script style noscript template head iframe object select button svg canvas".split())
OTHER_TAGS = set("nav footer aside dialog menu".split())
#: Words in class, id or role that name a part of each kind.
OTHER_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice breadcrumb breadcrumbs"
    " comment comments disqus related recommended share sharing social newsletter subscribe subscription signup login popup modal contentinfo complementary".split()
)
LAYOUT_WORDS = set("banner nav navbar navigation menu sidebar footer search overlay widget".split())
#: Words that tell what a page has rather than what the element is, as in has-ads or comments-open.
HAVING_WORDS = set("has with no open closed enabled wrap wrapper layout page".split())
MAIN_TAGS = {"article", "main"}
MAIN_WORDS = set("article articlebody main content post entry story".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text runs on in the text around them.
INLINE_TAGS = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Text elements: their ids are link targets, and inside the main part they are content, however often a site repeats them.
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th figcaption".split()) | INLINE_TAGS
#: An opening tag ends these open elements, as their end tags may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SPLIT = re.compile(r"[^a-z0-9]+")


@lru_cache(maxsize=1 << 14)
def _markup(tag: str, named: str) -> tuple[str, float]:
    """An element's label in the style tree, and its points by markup."""
    words = set(_SPLIT.split(named))
    if tag in OTHER_TAGS or words & OTHER_WORDS and not words & MAIN_TAGS:
        points = LAYOUT if tag not in OTHER_TAGS and words & HAVING_WORDS else OTHER
    elif tag == "form" or words & LAYOUT_WORDS and not words & MAIN_TAGS:
        points = LAYOUT
    else:
        points = MAIN if tag in MAIN_TAGS else NAMED_MAIN if words & MAIN_WORDS else 0.0
    return f"{tag} {re.sub('[0-9]+', '', named)}", points


@lru_cache(maxsize=1 << 16)
def _path(above: int, label: str) -> int:
    """The place in the style tree of an element with this label, below another place."""
    return xxhash.xxh64_intdigest(label, above & 0xFFFFFFFF) >> 1


class _Element:
    __slots__ = ("above", "tag", "path", "markup", "in_main", "hidden", "in_link", "judged", "size", "holds", "low", "needed", "removed", "style", "content", "last_child")

    def __init__(self, above: _Element | None, tag: str, path: int, markup: float, in_main: bool, hidden: bool, in_link: bool, judged: bool):
        self.above, self.tag, self.path, self.markup, self.in_main, self.hidden, self.in_link, self.judged = above, tag, path, markup, in_main, hidden, in_link, judged
        self.size, self.holds, self.low, self.needed, self.removed = 0.0, 0.0, False, False, False
        self.style, self.content, self.last_child = 0, 0, ""


class PageReader(HTMLParser):
    """Reads one page in a single pass.

    With ``describe``, ``elements`` maps the place in the style tree of each
    element to hashes of its presentation and content; parts named as furniture
    do not count as content of the elements around them. Otherwise ``blocks()``
    gives the text of the branches that stay. ``repeated`` maps the places of
    elements that repeat over the site to their points.
    """

    def __init__(self, repeated: Mapping[int, float] | None = None, describe: bool = False):
        super().__init__(convert_charrefs=True)
        self.repeated, self.describe = repeated or {}, describe
        self.stack = [_Element(None, "", 0, 0.0, False, False, False, False)]
        self.open: Counter[str] = Counter()
        self.elements: dict[int, tuple[int, int]] = {}
        self.opened: list[_Element] = []
        self.pieces: list[list[tuple[_Element, str]]] = []
        self.text: list[tuple[_Element, str]] = []

    def _end_block(self) -> None:
        if self.text:
            self.pieces.append(self.text)
            self.text = []

    def _judge(self) -> None:
        """Decides which branches are removed."""
        for element in reversed(self.opened):  # inner elements first
            element.above.size += element.size
            element.above.holds = max(element.above.holds, element.holds, element.markup)
        whole = self.stack[0].size or 1.0
        for element in self.opened:
            if element.markup <= 0 and (element.judged or element.markup):
                share = element.size / whole
                around = share >= 0.5 and element.holds >= (MAIN if element.markup == OTHER else NAMED_MAIN)
                markup = 0.0 if around else element.markup
                element.low = markup + WHOLE_TEXT * share + self.repeated.get(element.path, VARIED) < 0
                element.removed = element.low and markup < 0
            elif element.tag in INLINE_TAGS:
                element.low = element.above.low
            element.removed |= element.above.removed
        for here, data in chain.from_iterable(self.pieces):
            if not here.low and not here.removed and not data.isspace():
                while here and not here.needed:
                    here.needed, here = True, here.above
        for element in self.opened:
            element.removed |= element.above.removed or (element.low and not element.needed)

    def blocks(self) -> list[tuple[bool, str]]:
        """The text blocks that stay, with whether they are in a main part."""
        self._judge()
        out = []
        for pieces in self.pieces:
            kept = [(element, data) for element, data in pieces if not element.removed]
            if text := " ".join("".join([data for _, data in kept]).split()):
                out.append((any(element.in_main for element, _ in kept), text))
        return out

    def page(self) -> int:
        """A hash that copies of a page share."""
        return xxhash.xxh64_intdigest(array("Q", [self.stack[0].content, *chain.from_iterable((path, *hashes) for path, hashes in self.elements.items())]).tobytes())

    def _pop(self) -> None:
        done = self.stack.pop()
        self.open[done.tag] -= 1
        if not self.describe or done.hidden:
            return
        mix = lambda old, new: xxhash.xxh64_intdigest(new.to_bytes(8, "little"), old & 0xFFFFFFFF)
        if done.judged:
            style, content = self.elements.get(done.path, (0, 0))
            self.elements[done.path] = mix(style, done.style), mix(content, done.content)
        if done.markup >= 0:
            above = self.stack[-1]
            above.content = mix(above.content, done.content)

    def _close(self, tags: set[str], within: bool) -> None:
        """Ends the innermost open element of ``tags``. ``within``: only up to the nearest element that could not hold it."""
        if not any(self.open[t] for t in tags):
            return
        at = len(self.stack) - 1
        while self.stack[at].tag not in tags:
            if within and self.stack[at].tag not in INLINE_TAGS:
                return
            at -= 1
        while len(self.stack) > at:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
            self._close({"p"}, within=True)
            if tag in ENDS:
                self._close(ENDS[tag], within=True)
        if tag in VOID_TAGS:
            self.text.append((self.stack[0], " "))
            return
        above = self.stack[-1]
        names = ("class", "role", "itemprop") if tag in TEXT_TAGS else ("class", "id", "role", "itemprop")
        label, markup = _markup(tag, " ".join([v for k, v in attrs if k in names and v]).lower())
        if tag in ("html", "body"):
            markup = 0.0
        elif tag == "header" and not above.in_main:
            markup = min(markup, LAYOUT)
        path = _path(above.path, label)
        if self.describe and above.last_child != label:  # a run of equal children looks the same at any length
            above.style, above.last_child = xxhash.xxh64_intdigest(label, above.style & 0xFFFFFFFF), label
        in_main = markup > 0 or above.in_main and markup == 0
        hidden = above.hidden or tag in HIDDEN_TAGS
        judged = markup <= 0 and not hidden and tag not in ("html", "body") and tag not in INLINE_TAGS and not (above.in_main and tag in TEXT_TAGS)
        element = _Element(above, tag, path, markup, in_main, hidden, above.in_link or tag == "a", judged)
        if not self.describe:
            self.opened.append(element)
        self.stack.append(element)
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
        self._close({tag}, within=tag in INLINE_TAGS)

    def handle_data(self, data: str) -> None:
        here = self.stack[-1]
        if self.describe:
            here.content = xxhash.xxh64_intdigest(data.encode("utf-8", "surrogatepass"), here.content & 0xFFFFFFFF)
        elif not here.hidden:
            self.text.append((here, data))
            here.size += len(data) * (0.1 if here.in_link else 1.0)

    def read(self, html: str) -> PageReader:
        last = html.rfind("<")
        if last > html.rfind(">") and html[last + 1 : last + 2].strip(" =<0123456789"):
            html = html[:last]  # a tag that the page breaks off in
        self.feed(html)
        self.close()
        self._end_block()
        while len(self.stack) > 1:
            self._pop()
        return self


def main_text(html: str | None, repeated: Mapping[int, float] | None = None) -> str:
    """The main text of one page, one block a line. On a page that marks a main
    part, blocks outside it are left out."""
    blocks = PageReader(repeated).read(html or "").blocks()
    marked = any(in_main for in_main, _ in blocks)
    return "\n".join(text for in_main, text in blocks if in_main or not marked)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    signed = lambda x: pa.array([v - (1 << 64) if v >> 63 else v for v in x], pa.int64())
    for batch in batches:
        pages, ends, elements = [], [0], []
        for html in batch["html"].to_pylist():
            reader = PageReader(describe=True).read(html)
            pages.append(reader.page())
            elements += [(path, *hashes) for path, hashes in reader.elements.items()]
            ends.append(len(elements))
        columns = [signed(x) for x in zip(*elements, strict=True)] or [signed(())] * 3
        places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["path", "style", "content"]))
        yield pa.record_batch([batch["host"], batch["html_hash"], signed(pages), places], names=["host", "html_hash", "page", "elements"])


def style_tree(described: DataFrame) -> DataFrame:
    """Per ``host`` and ``path`` (an element's place in the tree): the number of
    distinct ``pages`` with it and its ``importance``, the mean of the entropies
    of its presentation and content, each as a share of the most it could be. On
    a single page everything is important."""
    seen = described.dropDuplicates(["host", "page"]).select("host", F.inline("elements"))
    kinds = F.explode(F.array(F.struct(F.lit("style").alias("kind"), F.col("style").alias("value")), F.struct(F.lit("content").alias("kind"), F.col("content").alias("value"))))
    counts = seen.select("host", "path", kinds.alias("x")).groupBy("host", "path", "x.kind", "x.value").agg(F.count(F.lit(1)).alias("n"))
    pages_with = F.sum("n")
    entropy = F.when(pages_with > 1, F.log(pages_with) - F.sum(F.col("n") * F.log("n")) / pages_with) / F.log(pages_with)
    by_kind = counts.groupBy("host", "path", "kind").agg(pages_with.alias("pages"), F.coalesce(entropy, F.lit(1.0)).alias("entropy"))
    return by_kind.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.avg("entropy").alias("importance"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    White space inside a block becomes one space, blocks are joined by line
    breaks, character references are decoded. NULL or empty html gives an empty
    text. Pages with a NULL url, or one without a host, form a site of their
    own. Broken markup is read as far as it goes. What a site repeats can only
    be seen on two distinct pages or more, and counts fully on many. Other
    columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host, F.coalesce("html", F.lit("")).alias("html")).withColumn("html_hash", F.xxhash64("html"))
    tables = Intermediates(pages.sparkSession)
    described = tables.save(rows.select("host", "html_hash", "html").mapInArrow(_describe, "host string, html_hash long, page long, elements array<struct<path: long, style: long, content: long>>"))
    # The fewer distinct pages there are, the less it says that they agree.
    points = (F.pow(F.col("importance") / REPEATED, F.lit(2)) - 1) * (1 - 1 / F.pow("pages", F.lit(2)))
    low = tables.save(style_tree(described).where(F.col("importance") < REPEATED).select("host", "path", points.alias("points")))
    # Each page gets the repeated places it has itself, so no list grows with the host.
    places = described.select("host", "html_hash", F.inline("elements")).join(low, ["host", "path"])
    repeated = tables.save(places.groupBy("host", "html_hash").agg(F.map_from_entries(F.collect_set(F.struct("path", "points"))).alias("repeated")))
    tables.drop(described, low)
    schema = "page_id long, url string, text string, n_chars long"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, dict(places or ())) for html, places in zip(batch["html"].to_pylist(), batch["repeated"].to_pylist(), strict=True)]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return rows.join(repeated, ["host", "html_hash"], "left").select("page_id", "url", "html", "repeated").mapInArrow(extract, schema)
