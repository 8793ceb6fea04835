"""Extract the main text of web pages with boosted trees over the sections of the page.

A page is read into its sections (elements that group others, or that carry a class, id or role).
Trees judge each section by its tag, attribute words, depth, text and link density, and by its
share among its siblings. The choice is then made for the whole page at once: a section can only
be kept if everything around it is, and is kept when it and the best choice inside it together
score above nothing. So no text survives inside a dropped menu, and an advert can still be cut out
of an article. Paragraphs, headings and other plain blocks follow their section.

The trees are trained on layouts composed here from the parts lists below; half of them carry no
telling attributes, so that structure has to decide.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from blotter.llm import trees

TRAINING_PAGES = 600

# Elements whose content is never text of the page.
SILENT = frozenset("head title script style noscript template svg math canvas iframe object select datalist "
                   "textarea button audio video map dialog".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr br input td th".split())
SECTIONS = frozenset("article main section div nav header footer aside form ul ol dl table figure details "
                     "fieldset center".split())
# Open elements that a new one of the same group closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# What can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# What such an implied end doesn't reach beyond.
SCOPES = SECTIONS | {"body", "html", "td", "th", "blockquote"}

# Words in class, id and role attributes that speak against and for main text.
CLUTTER_WORDS = frozenset("""
    ad ads advert advertisement adverts advertising adslot adsense banner sponsor sponsored promo promotion
    nav navbar navigation menu submenu breadcrumb breadcrumbs pager pagination toolbar topbar masthead tabs
    header footer foot copyright legal colophon sidebar side rail aside widget widgets related recommended
    recommendations popular trending more share sharing social follow cookie cookies consent gdpr privacy notice
    alert warning announcement popup modal overlay newsletter subscribe subscription signup login register search
    form complementary contentinfo dialog skip tags tagcloud paywall""".split())
# Names that tell the state of a page or what surrounds an element, such as has-sidebar and header-fixed.
STATE_STARTS = frozenset("has no not non without with hide show".split())
STATE_ENDS = frozenset("fixed open closed enabled disabled visible hidden on off".split())
COMMENT_WORDS = frozenset("""
    comment comments commentlist discussion disqus reply replies respond feedback""".split())
CONTENT_WORDS = frozenset("""
    article articlebody body content entry main maincontent post story text page prose blog news reading
    paragraph""".split())
_SPLIT = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


# Comments and declarations, then tags; a page cut off within one of them ends there. Quotes only
# protect what a tag could end at if they open an attribute's value.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+(?:>|\Z)
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+)*+)>
    | <(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""", re.DOTALL | re.VERBOSE)
_ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
# Elements whose content has no tags; it ends at their own end tag only.
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe")}


def _name_words(values: list[str]) -> set[str]:
    """The words of all names in attribute ``values``, but for names of states."""
    names = [[w.lower() for w in _SPLIT.findall(name)] for value in values for name in value.split()]
    return {w for words in names if words and words[0] not in STATE_STARTS and words[-1] not in STATE_ENDS for w in words}


class Page:
    """The sections of one page in page order, and its text by block."""

    def __init__(self, html: str):
        self.open: list[tuple[str, int]] = []
        self.silent = 0
        self.links = 0
        self.block = 0
        self.tags = ["body"]
        self.parents = [-1]
        self.depths = [0]
        self.words = [(0, 0, 0)]
        self.counts = [[0, 0, 0, 0, 0, 0]]
        self.pieces: list[tuple[int, int, str]] = []
        self._read(html)

    def _read(self, html: str) -> None:
        at = 0
        while found := _MARKUP.search(html, at):
            if found.start() > at:
                self.text_found(html[at:found.start()])
            at = found.end()
            end, tag, rest = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if end:
                self.tag_ended(tag)
                continue
            self.tag_started(tag, [(m[1].lower(), unescape(m[2] or m[3] or m[4] or "")) for m in _ATTRIBUTE.finditer(rest)]
                             if rest else [])
            if tag in _RAW_END:
                close = _RAW_END[tag].search(html, at)
                at = close.start() if close else len(html)
        if at < len(html):
            self.text_found(html[at:])

    @property
    def section(self) -> int:
        return self.open[-1][1] if self.open else 0

    def tag_started(self, tag: str, attrs: list[tuple[str, str]]) -> None:
        if tag not in IN_HEAD:
            self._leave_head(tag)
        if tag in ("html", "body"):
            return
        if tag in CLOSES:
            self._imply_end(CLOSES[tag])
        elif tag not in INLINE and any(t == "p" for t, _ in self.open[-4:]):
            self._imply_end({"p"})
        counts = self.counts[self.section]
        counts[0] += 1
        counts[4] += tag == "p"
        counts[5] += tag in ("input", "button", "select", "textarea")
        if tag not in INLINE:
            self.block += 1
        if tag in VOID:
            if tag == "br":
                self.pieces.append((self.section, self.block, " "))
            return
        if tag in ("td", "th"):
            self.pieces.append((self.section, self.block, " "))
        named = [v for k, v in attrs if k in ("class", "id", "role", "itemprop") and v]
        hidden = any(k == "hidden" for k, _ in attrs)
        section = self.section
        if tag in SECTIONS or (named and tag not in INLINE):
            found = _name_words(named)
            self.tags.append(tag)
            self.parents.append(section)
            self.depths.append(len(self.open))
            self.words.append(tuple(len(found & known) for known in (CLUTTER_WORDS, CONTENT_WORDS, COMMENT_WORDS)))
            self.counts.append([0, 0, 0, 0, 0, 0])
            section = len(self.tags) - 1
        self.silent += tag in SILENT or hidden
        self.links += tag == "a"
        self.open.append((tag if not hidden else tag + " hidden", section))

    def _leave_head(self, tag: str = "") -> None:
        """End an open head before what can't stand in it; ``body`` ends an open noscript there, too."""
        names = [name.split(" ")[0] for name, _ in self.open[-2:]]
        if names[-1:] == ["head"] or (tag == "body" and names == ["head", "noscript"]):
            self._pop(len(self.open) - 1 - (names[-1] != "head"))

    def _imply_end(self, ended: set[str]) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            tag = self.open[at][0]
            if tag in ended:
                self._pop(at)
                return
            if tag in SCOPES:
                return

    def _pop(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.silent -= tag in SILENT or tag.endswith(" hidden")
            self.links -= tag == "a"
        del self.open[at:]

    def tag_ended(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name.split(" ")[0] == tag:
                self._pop(at)
                return
            if tag in INLINE and name not in INLINE:
                return

    def text_found(self, data: str) -> None:
        if self.silent and data.strip():
            self._leave_head()
        if self.silent:
            return
        if "&" in data:
            data = unescape(data)
        section = self.section
        self.pieces.append((section, self.block, data))
        size = len(data.strip())
        counts = self.counts[section]
        counts[1] += size
        counts[2] += size if self.links else 0
        counts[3] += data.count(".") + data.count(",")

    def text(self, kept: np.ndarray) -> str:
        """The blocks of kept sections, one space for white space, joined by an empty line."""
        blocks: list[str] = []
        parts: list[str] = []
        last = -1
        for section, block, data in [*self.pieces, (0, -1, "")]:
            if block != last:
                if joined := " ".join("".join(parts).split()):
                    blocks.append(joined)
                parts, last = [], block
            if kept[section]:
                parts.append(data)
        return "\n\n".join(blocks)


def _inside(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums over each section and all within it; parents come before their children."""
    total = values.astype(float)
    for at in range(len(parents) - 1, 0, -1):
        total[parents[at]] += total[at]
    return total


def features(page: Page) -> np.ndarray:
    """One row per section of the page."""
    parents = np.array(page.parents)
    tags, size, linked, marks, paragraphs, inputs = _inside(parents, np.array(page.counts)).T
    tag = np.array(page.tags)
    words = np.array(page.words)
    above = np.maximum(parents, 0)
    n_siblings = np.bincount(above, minlength=len(parents))[above]
    place = np.zeros(len(parents))
    seen = np.zeros(len(parents))
    for at in range(1, len(parents)):
        place[at] = seen[parents[at]]
        seen[parents[at]] += 1
    main = np.isin(tag, ["article", "main"])
    within = main.copy()
    for at in range(1, len(parents)):
        within[at] |= within[parents[at]]
    holds = _inside(parents, main) - main > 0
    return np.stack([
        main, np.isin(tag, ["nav", "footer", "aside", "form"]), tag == "header", np.isin(tag, ["ul", "ol", "dl"]),
        within, holds, words[:, 0], words[:, 1], np.array(page.depths), np.log1p(size), linked / np.maximum(size, 1),
        size / (tags + 1), size / max(size[0], 1), size / np.maximum(size[above], 1), place / n_siblings.clip(1),
        n_siblings, np.log1p(paragraphs), marks / np.maximum(size, 1), inputs, words[:, 2],
    ], axis=1).astype(float)


def decode(parents: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Which sections to keep: the best choice in which every kept section's parent is kept."""
    best = scores.copy()
    for at in range(len(parents) - 1, 0, -1):
        if best[at] > 0:
            best[parents[at]] += best[at]
    kept = best > 0
    kept[0] = True
    for at in range(1, len(parents)):
        kept[at] &= kept[parents[at]]
    return kept


# Parts of made-up layouts: tag, class words, and what they hold.
_CLUTTER_PARTS = (
    ("nav", "main-nav", "links"), ("nav", "", "links"), ("ul", "menu", "links"), ("div", "breadcrumbs", "links"),
    ("header", "site-header", "short"), ("header", "", "short"), ("footer", "site-footer", "short"), ("footer", "", "short"),
    ("footer", "", "links"), ("aside", "sidebar", "links"), ("aside", "", "prose"), ("div", "sidebar", "prose"),
    ("div", "ad", "short"), ("div", "ad-banner", "prose"), ("section", "sponsored", "short"), ("div", "cookie-notice", "prose"),
    ("div", "alert", "short"), ("form", "newsletter", "form"), ("form", "", "form"), ("div", "search", "form"),
    ("div", "related", "links"), ("section", "comments", "comments"), ("div", "comment-list", "comments"),
    ("ol", "commentlist", "comments"), ("div", "social share", "links"), ("div", "popup", "short"), ("div", "promo", "prose"))
_CONTENT_PARTS = (("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"),
                  ("div", "article-body"), ("section", "story"), ("div", "entry-content"), ("div", "post-text"))


# Words of clutter that also stand in the names of what holds the main text, such as "sidebar-layout".
_MISLEADING = ("sidebar", "header", "nav", "menu", "footer", "banner", "side", "search", "alert", "tabs")


def _example(chance: random.Random) -> str:
    """A made-up page whose sections with main text carry ``data-main``, as do all around them."""
    def prose(most: int) -> str:
        return " ".join("x" * chance.randint(2, 9) + chance.choice(["", "", "", "", ",", "."])
                        for _ in range(chance.randint(2, most)))

    def name(words: str, main: bool = False) -> str:
        if main and chance.random() < 0.15:
            return f' class="{words} {chance.choice(_MISLEADING)}-layout"'
        if chance.random() < 0.4:
            return chance.choice(["", ' class="row"', ' class="c7"', ' class="wrap"'])
        return f' {chance.choice(["class", "class", "id"])}="{words}"' if words else ""

    def clutter() -> str:
        tag, words, kind = chance.choice(_CLUTTER_PARTS)
        attribute = name(words)
        if tag in ("div", "section", "ul", "ol") and kind in ("prose", "short", "comments"):
            attribute = f' class="{words}"'
        link = f'<a href="#">{prose(3)}</a>'
        inner = {
            "links": lambda: "".join(f"<li>{link}</li>" if tag in ("ul", "ol") else link + " " for _ in range(chance.randint(2, 12))),
            "short": lambda: prose(10), "prose": lambda: "".join(f"<p>{prose(40)}</p>" for _ in range(chance.randint(1, 3))),
            "form": lambda: f"<label>{prose(4)}</label><input><input>{prose(4)}",
            "comments": lambda: "".join(f'<div class="comment"><p>{prose(50)}</p></div>' for _ in range(chance.randint(1, 8))),
        }[kind]()
        if tag == "nav" and chance.random() < 0.5:
            inner = f"<ul>{inner}</ul>"
        return f"<{tag}{attribute}>{inner}</{tag}>"

    tag, words = chance.choice(_CONTENT_PARTS)
    blocks = [f"<p>{prose(chance.choice([8, 80, 200]))}</p>" for _ in range(chance.randint(1, 15))]
    for _ in range(chance.randint(0, 2)):
        extra = chance.choice([
            f"<ul data-main>{''.join(f'<li>{prose(12)}</li>' for _ in range(3))}</ul>", f"<div data-main><p>{prose(80)}</p></div>",
            f"<header data-main><h1>{prose(9)}</h1></header>", f"<section data-main><h2>{prose(5)}</h2><p>{prose(90)}</p></section>",
            f"<table data-main><tr><td>{prose(5)}</td><td>{prose(5)}</td></tr></table>", clutter()])
        blocks.insert(chance.randint(0, len(blocks)), extra)
    page = f"<{tag}{name(words, True)} data-main><h1>{prose(10)}</h1>{''.join(blocks)}</{tag}>"
    for _ in range(chance.randint(0, 2)):
        around = [clutter() for _ in range(chance.randint(0, 2))]
        around.insert(chance.randint(0, len(around)), page)
        page = f'<div{chance.choice(["", name("page", True), name("container", True), name("main", True)])} data-main>{"".join(around)}</div>'
    before, after = ("".join(clutter() for _ in range(chance.randint(0, 3))) for _ in range(2))
    return f"<body>{before}{page}{after}</body>"


class _LabelledPage(Page):
    """A made-up page that also notes which of its sections are marked as main text."""

    def __init__(self, html: str):
        self.main = [True]
        super().__init__(html)

    def tag_started(self, tag: str, attrs: list[tuple[str, str]]) -> None:
        super().tag_started(tag, attrs)
        if len(self.tags) > len(self.main):
            self.main.append(any(k == "data-main" for k, _ in attrs))


@lru_cache(maxsize=2)
def fit_sections(n_pages: int = TRAINING_PAGES, seed: int = 3) -> trees.Trees:
    """Trees for the probability that a section holds main text."""
    chance = random.Random(seed)
    pages = [_LabelledPage(_example(chance)) for _ in range(n_pages)]
    # A clutter word never speaks for main text, a content word never against it.
    return trees.fit(np.concatenate([features(p) for p in pages]), np.concatenate([p.main for p in pages]).astype(float),
                     {6: -1, 7: 1, 10: -1, 19: -1}, trees=80, depth=4)


def main_text(pages: list[str | None], model: trees.Trees) -> list[str]:
    """Main text of each page; empty for null, and for a page without any."""
    read = [Page(html or "") for html in pages]
    if not read:
        return []
    good = model.probability(np.concatenate([features(p) for p in read])).clip(1e-9, 1 - 1e-9)
    scores = np.split(np.log(good / (1 - good)), np.cumsum([len(p.tags) for p in read])[:-1])
    return [p.text(decode(np.array(p.parents), s)) for p, s in zip(read, scores)]


def _extract(model: trees.Trees, at_once: int = 200) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                part = batch.slice(first, at_once)
                texts = main_text(part["html"].to_pylist(), model)
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["row", "text", "n_chars"])
    return run


def extract_text(pages: DataFrame, model: trees.Trees | None = None, keep: list[str] | None = None) -> DataFrame:
    """Every page as struct ``row`` (columns ``keep``, all by default) with its main ``text`` and
    ``n_chars``. Needs column ``html``; null counts as an empty page, whose text is empty.
    """
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep or pages.columns]).alias("row"),
                        F.col("html").cast("string").alias("html"))
    schema = rows.select("row").schema.add("text", StringType()).add("n_chars", LongType())
    return rows.mapInArrow(_extract(model or fit_sections()), schema)
