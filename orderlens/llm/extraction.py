"""The main text of web pages, by the maximum-scoring subsequence of words and tags.

Every word scores one and every tag a negative weight. One linear scan finds the
run of words and tags with the highest sum: the region of the page that is mostly
text. Pages whose markup names their article teach the weights of tags, and which
elements (by tag or class) stand beside an article instead of in it. The words of
these score nothing, inside the region too, unless they hold the article or most
of the text. A list of usual names (menus, adverts, comments and so on) helps
where the labelled pages have no such element.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columnar import by_bytes, extended, with_columns, without

#: Comments, elements that never hold text to read, and tags; the last of each kind may be cut off.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"""
                    r"""|<[/!?]?[a-zA-Z](?:"[^"<>]*"|'[^'<>]*'|[^>])*+(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that stand in a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and names of classes, ids and roles, that aren't part of an article. Words may stand before such a name
#: ("site-footer"), but not those that say something about the element around it ("has-sidebar").
OTHER_ELEMENTS = set("nav aside footer form button select dialog menu".split())
OTHER_NAMES = re.compile(r"(?!(?:has|is|no|with|without)[-_])(?:[a-z0-9]+[-_])*(?:(?:site|page|top|global)[-_]?header|masthead|"
                         r"ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|login|menu|"
                         r"nav|navbar|navigation|newsletter|notices?|popup|promos?|promotions?|related|share|sharing|sidebar|social|sponsors?|"
                         r"sponsored|subscribe|toolbar|widget)(?:[-_](?:area|banner|box|container|links|list|section|wrapper))?", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Tags that articles and what stands beside them are both made of: only their classes tell them apart.
COMMON = set("div section p ul ol li dl dt dd table tbody thead tr td th blockquote pre figure figcaption center".split())
#: Open elements that end where one of the key's kind begins. Any block ends a paragraph.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
            "option": {"option"}}
ARTICLE = {"article", "main"}


@dataclass
class Weights:
    """What labelled pages teach: the weight of each tag (the empty one's is for unknown ones), and names that stand beside articles."""

    tags: dict[str, float]
    beside: frozenset[str] = frozenset()


@dataclass
class Token:
    """A tag (``tag``), or text with its number of words; ``inside`` an element that names itself an article."""

    tag: str = ""
    text: str = ""
    words: int = 0
    inside: bool = False


class Elements:
    """The open elements while a page is read, each with its first token, its names and whether it is something else by them.

    ``ended`` has those that are complete, as first token, end, names and that mark.
    """

    def __init__(self) -> None:
        self.open: list[tuple[str, int, list[str], bool]] = []
        self.blocks: list[int] = []
        self.count: Counter = Counter()
        self.ended: list[tuple[int, int, list[str], bool]] = []

    def begin(self, name: str, at: int, names: list[str], other: bool) -> None:
        if name not in INLINE:
            while self.blocks and self.open[self.blocks[-1]][0] in {"p"} | ENDED_BY.get(name, set()):
                self.end_from(self.blocks[-1], at)
            self.blocks.append(len(self.open))
        self.open.append((name, at, names, other))
        self.count[name] += 1

    def end(self, name: str, at: int) -> None:
        """End the innermost element ``name``, whose closing tag is at ``at``, and all that is open inside it."""
        if not self.count[name]:
            return
        place = len(self.open) - 1
        while self.open[place][0] != name:
            place -= 1
        self.end_from(place + 1, at)
        self.end_from(place, at + 1)

    def end_from(self, place: int, at: int) -> None:
        while len(self.open) > place:
            name, first, names, other = self.open.pop()
            self.count[name] -= 1
            if names:
                self.ended.append((first, at, names, other))
        while self.blocks and self.blocks[-1] >= place:
            self.blocks.pop()


def tokens(page: str) -> tuple[list[Token], list[tuple[int, int, list[str], bool]]]:
    """The page's tags and texts in order, and its elements with the names by which they can be told apart.

    An element without a closing tag ends with its parent. Headings, articles and
    what holds the whole page have no such names.
    """
    found, at, elements = [], 0, Elements()
    for m in [*MARKUP.finditer(page), None]:
        text = page[at:m.start() if m else len(page)]
        depth = elements.count["article"] + elements.count["main"]
        if text:
            found.append(Token(text=text, words=len(text.split()), inside=depth > 0))
        if m is None:
            break
        at = m.end()
        tag = TAG.match(m[0])
        if m[1] or not tag:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if closing:
            elements.end(name, len(found))
        elif name not in VOID:
            classes = " ".join(filter(None, (x for g in NAMED.findall(m[0]) for x in g))).split()
            other = name in OTHER_ELEMENTS or name == "header" and not depth or any(map(OTHER_NAMES.fullmatch, classes))
            names = [f".{c}" for c in classes] or [name] * (name not in COMMON | INLINE)
            fixed = name in {"html", "body", "head"} | ARTICLE | HEADINGS
            elements.begin(name, len(found), [] if fixed else names or [name] * other, other)
        found.append(Token(tag="/" * closing + name, inside=depth > 0 or name in ARTICLE))
    elements.end_from(0, len(found))
    return found, sorted(elements.ended, key=lambda e: (e[0], -e[1]))


def article_tokens(page: str, beside: frozenset[str]) -> list[Token]:
    """The page's tokens without elements that aren't part of an article by what labelled pages or the usual names say."""
    found, elements = tokens(page)
    return without_others(found, [(begin, end) for begin, end, names, other in elements if other or not beside.isdisjoint(names)])


def without_others(found: list[Token], others: list[tuple[int, int]]) -> list[Token]:
    """``found`` less the ranges ``others``, except those that hold an article or most of the page's words.

    Where the page marks articles, only the words inside them count for that.
    """
    marked = any(t.tag in ARTICLE for t in found)
    words = [0, *accumulate(t.words * (t.inside or not marked) for t in found)]
    articles = [0, *accumulate(t.tag in ARTICLE for t in found)]
    kept, at = [], 0
    for begin, end in sorted(others):
        if begin >= at and articles[begin] == articles[end] and 2 * (words[end] - words[begin]) <= words[-1]:
            kept += found[at:begin]
            at = end
    return kept + found[at:]


def names_beside(pages: list[str]) -> frozenset[str]:
    """Names of elements that stand beside the articles of ``pages`` more often than in them.

    Of elements inside each other only the outermost beside an article counts.
    """
    count: Counter = Counter()
    for page in pages:
        found, elements = tokens(page)
        articles = [0, *accumulate(t.tag in ARTICLE for t in found)]
        done = 0
        for begin, end, names, other in elements:
            if begin < done or articles[begin] < articles[end]:
                continue
            inside = found[begin].inside
            if other or not inside:
                done = end
            if not (other and inside):
                count.update({n: -1 if inside else 1 for n in names})
    return frozenset(n for n, more in count.items() if more > 0)


def fit(pages: list[str]) -> Weights:
    """What ``pages``, which have an article element, teach.

    A tag costs a tenth of a word, also an unknown one, and the more it occurs outside articles the more:
    up to twice the longest text found outside one.
    """
    beside = names_beside(pages)
    inside: Counter = Counter()
    outside: Counter = Counter()
    longest = 20
    for page in pages:
        for t in article_tokens(page, beside):
            if t.tag:
                (inside if t.inside else outside)[t.tag] += 1
            elif not t.inside:
                longest = max(longest, t.words)
    weights = {t: -0.1 - 2 * longest * outside[t] / (inside[t] + outside[t]) for t in inside | outside}
    return Weights({"": -0.1} | {t: w for t, w in weights.items() if inside[t] or t.lstrip("/") not in COMMON | INLINE}, beside)


def region(found: list[Token], tags: dict[str, float]) -> tuple[int, int]:
    """Begin and end of the run of tokens with the highest sum; of equal ones the first. Empty if none is positive."""
    best, span, total, begin = 0.0, (0, 0), 0.0, 0
    for i, t in enumerate(found):
        if total <= 0:
            total, begin = 0.0, i
        total += tags.get(t.tag, tags[""]) if t.tag else t.words
        if total > best:
            best, span = total, (begin, i + 1)
    return span


def main_text(page: str, weights: Weights) -> str:
    """Blocks of the region, each with its white space as single spaces, two line feeds apart."""
    found = article_tokens(page, weights.beside)
    begin, end = region(found, weights.tags)
    blocks = [""]
    for t in found[begin:end]:
        if not t.tag:
            blocks[-1] += t.text
        elif t.tag.lstrip("/") == "br":
            blocks[-1] += " "
        elif t.tag.lstrip("/") not in INLINE:
            blocks.append("")
    return "\n\n".join(filter(None, (" ".join(unescape(b).split()) for b in blocks)))


def learn(pages: DataFrame, most: int = 200) -> Weights:
    """Weights from about ``most`` pages that mark their article, drawn by a hash of address and content; equal pages count once."""
    marked = pages.where(F.lower("html").contains("<article") | F.lower("html").contains("<main")).select(
        "html", F.xxhash64("url", "html").alias("_draw"))
    number = marked.agg(F.approx_count_distinct("_draw")).first()[0]
    drawn = marked.where(F.pmod("_draw", F.lit(1_000_000)) < F.lit(1e6 * most / max(1, number)))
    return fit([r["html"] for r in drawn.groupBy("_draw").agg(F.first("html").alias("html")).orderBy("_draw").collect()])


def extract(pages: DataFrame, weights: Weights, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``text`` and ``n_chars`` of each whole ``html``; empty and 0 for a null one or one without text."""
    pages = without(pages, "text", "n_chars")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "html"):
            texts = [main_text(h or "", weights) for h in batch["html"].to_pylist()]
            yield with_columns(batch, keep, {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    read = pages.select(*dict.fromkeys([*keep, "html"]))
    return read.mapInArrow(extracted, extended(pages.select(*keep).schema, "text string, n_chars long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract(pages, learn(pages), ["page_id", "url"])
