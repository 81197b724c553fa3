"""Main text of web pages by a maximum-scoring run of tokens.

A page is a row of tokens: words score positive, tags negative, and the
contiguous run with the highest total, found in one linear scan, is the
article. The weights come from labelled pages: pages whose own markup names
their article (``article``, ``main`` or ``itemprop="articleBody"``) show which
kinds of elements hold article words and which hold other words. A kind is a
tag name or a word of a ``class``, ``id`` or ``role`` attribute.

Words inside elements that hold no article text (menus, adverts, forms and the
like) score negative and are left out even in the middle of the article. An
element that is only named like these, but holds the marked article or nearly
all words of the page, is not left out.
A null or empty page, or one without an article, gives an empty text. Repeated
pages give the same text each. A tag that never ends reaches to the end of the
page, as in browsers.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources.tables import read_table

# Elements whose whole content is not text of the page.
RAW = "script|style|template|noscript|svg|math|iframe|object|textarea|select|title"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<(?P<raw>{RAW})(?=[\s/>]).*?(?:</(?P=raw)\s*>|$)|<[!?][^>]*(?:>|$)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*+)(?:>|$)""",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr "
                   "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where a like one begins.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
# Elements that hold the blocks of a text.
SECTIONS = frozenset("article div main section td".split())
# Tags that any part of a page may use.
PLAIN = INLINE | SECTIONS | frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre table tbody tr ul".split())
# Kinds that mark the article itself.
ARTICLE = frozenset("article main articlebody".split())
# Kinds that are not article text unless labelled pages say otherwise.
OTHER = frozenset(
    "ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs button comment comments consent "
    "cookie cookies dialog disqus footer form head header login menu nav navbar navigation newsletter notice popup "
    "promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())
# Elements that hold the page or its article, whatever they are named.
WHOLE = ARTICLE | {"html", "body"}
# Names of what readers wrote, which may be far longer than the article.
REPLIES = frozenset("comment comments disqus replies".split())
# An element that is only named like other content holds the article if it has this many times the words kept elsewhere.
WRAPPER_SHARE = 10
WORD_SCORE = 1.0
LEAST_TAG_COST = 0.001
PLAIN_COST = 0.3
FIRM = 3.0


def kinds(tag: str, rest: str) -> list[str]:
    """The kinds of an element: its tag and the words that name it.

    Names of elements around the whole page or article only count if they mark the article.
    """
    found = [tag]
    for groups in NAMES.findall(rest):
        found += re.split(r"[\s_-]+", "".join(groups).lower())
    return [k for k in found if k and (tag not in WHOLE or k in WHOLE)]


def cost_of(kind: str, weights: dict[str, float]) -> float:
    """What a kind of element counts against the article; plain tags never count much."""
    weight = weights.get(kind, -FIRM if kind in OTHER else 0.0)
    return -weight if kind in OTHER or kind not in PLAIN else min(-weight, PLAIN_COST)


Token = tuple[str, bool, bool, float]


class Scan:
    """The tokens of a page, and the runs of tokens that its sections hold.

    A token is ``(text, kept, starts a block, tag cost)``; the words of tokens
    that are not kept lie in an element without article text. The names of
    elements that begin at a place in ``spared`` do not count. ``lost`` tells
    which elements left out for their names may hold the article: their words,
    how many enclose one another, and the places of these as a linked list.
    """

    def __init__(self, page: str, weights: dict[str, float], spared: frozenset[int]):
        self.tokens: list[Token] = []
        self.sections: list[tuple[int, int]] = []
        self.lost: list[tuple[int, int, tuple]] = []
        self.words_kept = self.words = 0
        # Open elements: tag, kept, first token, and the places left out for their name (None: left out for a tag).
        self.stack: list[tuple[str, bool, int, tuple | None]] = []
        self.open: Counter[str] = Counter()
        # Open elements that may hold the article: depth, words before, share, places.
        self.hidden: list[tuple[int, int, int, tuple]] = []
        self.candidates: list[tuple[int, int, tuple]] = []
        self.told = False
        self._read(page, weights, spared)
        self.lost = [(words, places[0], places) for words, share, places in self.candidates
                     if words > share * self.words_kept]

    def _text(self, text: str, block: bool) -> None:
        kept, places = self.stack[-1][1::2] if self.stack else (True, ())
        self.tokens.append((text, kept, block, 0.0))
        words = len(text.split())
        self.words_kept += words if kept else 0
        self.words += words if places is not None else 0

    def _close(self, tag: str) -> None:
        while self.open[tag]:
            name, kept, start, _ = self.stack.pop()
            self.open[name] -= 1
            if name in SECTIONS:
                self.sections.append((start, len(self.tokens)))
            self.told = self.told or (name == "article" and kept)
            while self.hidden and self.hidden[-1][0] >= len(self.stack):
                _, before, share, places = self.hidden.pop()
                self.candidates.append((self.words - before, share, places))
            if name == tag:
                return

    def _open(self, tag: str, named: list[str], cost: float, tag_cost: float, place: int) -> None:
        kept, places = self.stack[-1][1::2] if self.stack else (True, ())
        # Articles that follow the page's own one are comments or teasers.
        if places and not self.told and not ARTICLE.isdisjoint(named):
            self.hidden.append((len(self.stack), self.words, 1, places))
        if cost >= 1 and places is not None:
            places = (places[0] + 1 if places else 1, place, places) if tag_cost < 1 else None
            if places and REPLIES.isdisjoint(named):
                self.hidden.append((len(self.stack), self.words, WRAPPER_SHARE, places))
        self.stack.append((tag, cost < 1 and kept, len(self.tokens), places))
        self.open[tag] += 1

    def _read(self, page: str, weights: dict[str, float], spared: frozenset[int]) -> None:
        at, block = 0, True
        for token in TOKEN.finditer(page):
            if token.start() > at:
                self._text(page[at:token.start()], block)
                block = False
            at = token.end()
            tag = (token["tag"] or "").lower()
            if not tag:
                continue
            if tag == "br":
                self.tokens.append((" ", not self.stack or self.stack[-1][1], block, LEAST_TAG_COST))
                continue
            block = block or tag not in INLINE
            cost = tag_cost = cost_of(tag, weights)
            if token["end"]:
                self._close(tag)
            else:
                if tag in SELF_CLOSING and self.stack and self.stack[-1][0] == tag:
                    self._close(tag)
                named = [tag] if token.start() in spared else kinds(tag, token["rest"])
                cost = max(cost_of(kind, weights) for kind in named)
                if tag not in VOID and (tag not in INLINE or cost >= 1):
                    self._open(tag, named, cost, tag_cost, token.start())
            self.tokens.append(("", True, block, max(LEAST_TAG_COST, cost)))
        self._text(page[at:], block)
        while self.stack:
            self._close(self.stack[-1][0])


def scan(page: str, weights: dict[str, float]) -> tuple[list[Token], list[tuple[int, int]]]:
    """The tokens and sections of a page, once no element left out for its name holds the article."""
    spared: frozenset[int] = frozenset()
    at_once = 1
    while True:
        found = Scan(page, weights, spared)
        if not found.lost:
            return found.tokens, found.sections
        # The outermost first: it may hold an article that tells the others for comments. Twice as many each time.
        places, around = max(found.lost, key=lambda lost: lost[:2])[2], []
        while places:
            around.append(places[1])
            places = places[2]
        spared |= set(around[-at_once:])
        if at_once > 8:
            # Hardly any page gets here; thousands of such elements must not take a pass each.
            spared |= {places[1] for *_, places in found.lost}
        at_once *= 2


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The article of a page, one line per block.

    The best run is completed to the section that holds it, so that a short
    paragraph behind an advert is not lost.
    """
    tokens, sections = scan(page or "", weights)
    best, run, total, start = 0.0, (0, 0), 0.0, 0
    for i, (text, kept, _, cost) in enumerate(tokens):
        words = len(text.split()) if text else 0
        total += words * (WORD_SCORE if kept else -WORD_SCORE) - cost
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, run = total, (start, i + 1)
    around = [s for s in sections if s[0] <= run[0] and run[1] <= s[1]] if best else []
    if around:
        run = min(around, key=lambda s: s[1] - s[0])
    blocks: list[list[str]] = [[]]
    for text, kept, block, _ in tokens[slice(*run)]:
        if block and blocks[-1]:
            blocks.append([])
        if kept and text:
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks)
    return "\n".join(line for line in lines if line)


def count_kinds(page: str | None) -> tuple[Counter, Counter]:
    """Words per kind of enclosing element, in and outside the marked article; none without a mark.

    Marked elements inside others without article text are comments or teasers.
    Only if all are, the first is the article whatever encloses it.
    """
    inside, outside = Counter(), Counter()
    # Open elements: tag, all kinds around, place of the innermost marked one (-1: none), whether no other content
    # lies between, whether other content encloses the mark, and whether any is open.
    top = ("", frozenset(), -1, False, False, False)
    stack, still_open = [top], Counter()
    runs: list[tuple[int, frozenset[str], bool, int]] = []
    at = 0

    def close(tag: str) -> None:
        while still_open[tag]:
            name = stack.pop()[0]
            still_open[name] -= 1
            if name == tag:
                return

    for token in TOKEN.finditer(page or ""):
        words = len(page[at:token.start()].split())
        at = token.end()
        _, around, place, clean, enclosed, other = stack[-1]
        if words and len(stack) > 1:
            runs.append((words, around, clean, place if enclosed else -1))
        tag = (token["tag"] or "").lower()
        if not tag or tag in VOID:
            continue
        if token["end"]:
            close(tag)
            continue
        if tag in SELF_CLOSING and stack[-1][0] == tag:
            close(tag)
            _, around, place, clean, enclosed, other = stack[-1]
        named = kinds(tag, token["rest"])
        plain = OTHER.isdisjoint(named)
        if not ARTICLE.isdisjoint(named):
            place, clean, enclosed = token.start(), True, other
        stack.append((tag, around if around.issuperset(named) else around.union(named), place, clean and plain, enclosed,
                      other or not plain))
        still_open[tag] += 1
    article = min((place for _, _, clean, place in runs if clean), default=-1)
    for words, found, clean, place in runs:
        target = inside if clean and place == article else outside
        for kind in found:
            target[kind] += words
    return (inside, outside) if inside else (Counter(), Counter())


def learn_weights(pages: DataFrame, sample_size: int = 1000) -> dict[str, float]:
    """Weights per kind of element from at most ``sample_size`` pages that mark their article.

    A kind's weight is the log of how often it encloses article words against
    other words, at most 0: no element earns a score without words in it.
    """
    marked = (pages.where(F.col("html").rlike(r"(?i)<(article|main)[\s>]|articleBody"))
              .select(F.xxhash64("html").alias("chance"), "html"))
    # Only hashes are sorted; then the pages up to the last one drawn are read, equal pages once.
    drawn = marked.select("chance").distinct().orderBy("chance").limit(sample_size).agg(F.max("chance")).first()[0]
    sample = marked.where(F.col("chance") <= F.lit(drawn)).dropDuplicates(["chance"]).select("html")

    def count(htmls: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "inside": i[k], "outside": o[k]} for k in {*i, *o}]
                         for i, o in map(count_kinds, htmls.to_pylist())],
                        pa.list_(pa.struct([("kind", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())])))

    counted = F.arrow_udf(count, "array<struct<kind:string,inside:bigint,outside:bigint>>")("html")
    totals = (sample.select(F.explode(counted).alias("c")).groupBy("c.kind")
              .agg(F.sum("c.inside").alias("inside"), F.sum("c.outside").alias("outside")).collect())
    weights = {}
    for r in totals:
        prior = FIRM if r.kind in OTHER else 0.0
        weights[r.kind] = max(-FIRM, min(0.0, math.log((r.inside + 1) / (r.outside + 1)) - prior))
    # Elements around the whole page say nothing about the words in them.
    return weights | {k: 0.0 for k in (*ARTICLE, "html", "body")}


def main_text_column(weights: dict[str, float], page: Column | str) -> Column:
    """The article of a page as a column expression."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), weights) for p in pages], pa.string())

    return F.arrow_udf(extract, "string")(page)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page and its length in characters."""
    pages = read_table(spark, sf_dir, "pages")
    texts = pages.select("page_id", "url", main_text_column(learn_weights(pages), "html").alias("text"))
    return texts.select("*", F.char_length("text").cast("long").alias("n_chars"))
