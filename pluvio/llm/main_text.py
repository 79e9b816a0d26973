"""Main text of web pages: flat text blocks, kept or dropped by a decision tree.

A page is cut into blocks wherever a block element starts or ends.  The tree sees
each block's word count and link density, those of its two neighbours, and whether
the elements around it name an article or something else.  It is trained on a small labelled table of
blocks from pages laid out by rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import product

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.trees import Rule, predict, rules

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select)(?=[\s/>])(?:[^>]*/>|[^>]*>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*>|<[!?][^>]*>", re.I | re.S)
_GROUPS = {"article", "aside", "body", "button", "details", "dialog", "div", "dl", "fieldset", "figure", "footer", "form", "head",
           "header", "html", "main", "menu", "nav", "ol", "section", "table", "ul"}
_BLOCKS = _GROUPS | {"address", "blockquote", "caption", "center", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "hr",
                     "legend", "li", "option", "p", "pre", "summary", "tbody", "td", "tfoot", "th", "thead", "title", "tr"}
_ASIDE = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav"}
# Parts of names that say an element holds something else than the article, and parts that say nothing.
_OTHERS = re.compile(r"(?:ads?|advert\w*|banners?|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menus?|modal|nav\w*|"
                     r"newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|"
                     r"subscribe|toolbar|widgets?)", re.I)
_PLAIN = re.compile(r"(?:area|bar|block|bottom|box|buttons?|container|form|global|inner|items?|left|links?|lists?|main|page|posts?|primary|right|"
                    r"secondary|section|site|slot|thread|top|wrap(?:per)?|[0-9]*)", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "place")
ASIDE, UNNAMED, ARTICLE = 0.0, 1.0, 2.0  # values of "place"


def _is_aside(name: str) -> bool:
    """Whether a class or id such as "site-footer" names something else; "has-sidebar" and "comments-open" do not."""
    parts = re.split("[_-]+", name)
    return any(map(_OTHERS.fullmatch, parts)) and all(_OTHERS.fullmatch(part) or _PLAIN.fullmatch(part) for part in parts)


def _blocks(html: str) -> list[tuple[str, int, int, float]]:
    """(text, words, words in links, place) of each block with text."""
    found, open_, parts, at, in_link = [], [], [], 0, False

    def close_block() -> None:
        # references are decoded before white space is trimmed, as they may stand for white space
        text = " ".join(unescape("".join(part for part, _ in parts)).split())
        if text:
            linked = sum(len(unescape(part).split()) for part, link in parts if link)
            article = next((i for i, (name, _) in enumerate(open_) if name in ("article", "main")), None)
            aside = any(other or (name == "header" and article is None) for name, other in open_)
            found.append((text, len(text.split()), linked, ASIDE if aside else UNNAMED if article is None else ARTICLE))
        parts.clear()

    for markup in _MARKUP.finditer(html):
        if markup.start() > at:
            parts.append((html[at:markup.start()], in_link))
        at = markup.end()
        name = (markup[3] or "").lower()
        if name in _BLOCKS:
            close_block()
            if name in _GROUPS and markup[2]:
                last = next((i for i in reversed(range(len(open_))) if open_[i][0] == name), None)
                if last is not None:
                    del open_[last:]
            elif name in _GROUPS:
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(markup[4])) if markup[4] else ""
                open_.append((name, name in _ASIDE or (name not in ("html", "body", "main") and any(map(_is_aside, names.split())))))
        elif name == "a":
            in_link = not markup[2]
        elif name in ("br", "img", "wbr"):
            parts.append((" " if name == "br" else "", in_link))
    parts.append((html[at:], in_link))
    close_block()
    return found


def block_features(html: str) -> tuple[list[str], list[tuple[float, ...]]]:
    """The texts of a page's blocks, and their FEATURES."""
    blocks = _blocks(html)
    own = [(float(words), linked / words) for _, words, linked, _ in blocks]
    around = [(0.0, 0.0), *own, (0.0, 0.0)]
    return [b[0] for b in blocks], [(*around[i + 1], *around[i], *around[i + 2], b[3]) for i, b in enumerate(blocks)]


def labelled_blocks() -> list[tuple[float, ...]]:
    """FEATURES and label (1: main text) of blocks from pages laid out by rule.

    The layouts name their parts by element, by class or not at all, with short
    and long paragraphs and notices.  Words that start with "keep" are main text.
    """
    text = lambda word, n: " ".join([word] * n)
    part = {
        "element": ("<nav>{}</nav>", "<article>{}</article>", "<aside>{}</aside>", "<footer>{}</footer>"),
        "class": ('<div class="menu">{}</div>', '<div class="post">{}</div>', '<div class="ad">{}</div>', '<div id="footer">{}</div>'),
        "none": ("<div>{}</div>", "<div>{}</div>", "<div>{}</div>", "<div>{}</div>"),
    }
    table = []
    for (style, (menu, main, aside, foot)), links, short, long, noise in product(
            part.items(), (2, 6), (1, 3, 9), (15, 60, 200), (1, 4, 12, 30, 90)):
        if style == "none" and noise > short:
            continue  # long text in elements without a name can't be told from the article
        page = menu.format("".join(f"<li><a>{text('drop', 2)}</a></li>" for _ in range(links))) + aside.format(text("drop", noise))
        words = (long, long + 7) if style == "none" else (long, short, long, short)
        page += main.format(f"<h1>{text('keep', 6)}</h1>" + "".join(f"<p>{text('keep', n)}</p>" for n in words)
                            + ("" if style == "none" else f"<p><a>{text('keep', short)}</a></p>" + aside.format(text("drop", noise))))
        page += foot.format(text("drop", noise)) + foot.format(f"<a>{text('drop', short)}</a>")
        texts, features = block_features(page)
        table += [(*f, float(t.startswith("keep"))) for t, f in zip(texts, features, strict=True)]
    # where the page names the place of a block, its size, links and neighbours say nothing
    sizes = [(n, links) for n in (0.0, 1.0, 3.0, 15.0, 60.0, 200.0, 2000.0) for links in (0.0, 0.3, 1.0)]
    for before, own, after in product(sizes, sizes[3:], sizes):
        table += [(*own, *before, *after, place, label) for place, label in ((ASIDE, 0.0), (ARTICLE, 1.0))]
    return table


def fit_blocks(spark: SparkSession, labelled: list[tuple[float, ...]] | None = None) -> Rule:
    """A decision tree over FEATURES, fitted on ``labelled`` rows or else on ``labelled_blocks``."""
    table = spark.createDataFrame(labelled or labelled_blocks(), [*FEATURES, "label"])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
    (rule,) = rules(DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=3, seed=1).fit(rows).toDebugString)
    return rule


def extract(html: str, rule: Rule) -> str:
    texts, features = block_features(html)
    return "\n".join(t for t, f in zip(texts, features, strict=True) if predict(rule, f) == 1.0)


def main_text(html: Column, rule: Rule) -> Column:
    """Main text of each page, its blocks joined by line breaks; empty if there is none or the page is null.

    Pages are read whole, in time proportional to their length.
    """
    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([extract(page.as_py(), rule) for page in pages], pa.string())

    return extracted(F.coalesce(html.cast("string"), F.lit("")))
