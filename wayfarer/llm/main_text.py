"""Main text of web pages by boosted trees over the elements of the page.

A page is read into its block elements. Each is described by how dense its
subtree is in text, links and sentences, by its tag and the words in its class,
id and role, by those of the elements around it, by its depth and its place
among its siblings. Boosted trees give the log odds that an element holds part
of the article. The decision runs from the top: an element that is left out
takes all inside it along, and an element stays if it, or something inside it,
outweighs what speaks against it, so no part is kept within a part that is not.

The trees are fitted on pages that are put together here from usual layouts,
where it is known which words belong to the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.boosting import BoostedTrees, fit_trees
from wayfarer.llm.text import sliced

_BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is no text of the page, and forms' controls, which also end where the next block begins.
_NEVER_TEXT = {"script", "style", "template", "noscript", "title", "textarea", "iframe", "svg"}
_CONTROLS = {"select", "button"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that end when one of their kind begins.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
_END_TAGS = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in _NEVER_TEXT}
_TAG_NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
_NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Words before a part of the page that say whether the page has it, not that the element is it.
_ABOUT_OTHERS = {"no", "has", "with", "without", "hide", "show"}


def name_words(names: str) -> list[str]:
    """The words in an element's class, id and role; "no-sidebar" and "hasSidebar" hold none."""
    found = []
    for name in names.split():
        parts = [part.lower() for part in _NAME_PART.findall(name)]
        if not _ABOUT_OTHERS.intersection(parts):
            found += parts
    return found


class _Markup:
    """Walks through the tags of a page in time linear in its length, whatever is broken in it."""

    def __init__(self, page: str):
        self.page = page
        self._absent: set[str] = set()

    def find(self, what: str, at: int) -> int:
        """Where ``what`` comes next; the end of the page if nowhere. What was once not found isn't looked for again."""
        found = -1 if what in self._absent else self.page.find(what, at)
        if found < 0:
            self._absent.add(what)
            return len(self.page)
        return found

    def find_end_tag(self, tag: str, at: int) -> int:
        found = None if tag in self._absent else _END_TAGS[tag].search(self.page, at)
        if found is None:
            self._absent.add(tag)
            return len(self.page)
        return found.start()

    def tag_end(self, at: int) -> int:
        """The place of the > that ends the tag at ``at``; one within a quoted value doesn't."""
        end = start = self.find(">", at)
        while start < len(self.page):
            inside = self.page[at:start]
            opened = max(inside.rfind('="'), inside.rfind("='"))
            if opened < 0 or inside.find(inside[opened + 1], opened + 2) >= 0:
                return start
            closing = self.find(inside[opened + 1], start)
            at, start = closing + 1, self.find(">", closing + 1)
        return end

    def tags(self) -> Iterator[tuple[int, int, str, str, str]]:
        """(where it begins, where it ends, "/" if it closes, name, attributes) of each tag; comments have no name."""
        at = 0
        while (begin := self.find("<", at)) < len(self.page):
            name = _TAG_NAME.match(self.page, begin + 1)
            if self.page.startswith("<!--", begin):
                at = min(self.find("-->", begin + 4) + 3, len(self.page))
                yield begin, at, "", "", ""
            elif name or self.page[begin + 1 : begin + 2] in ("!", "?"):
                end = self.tag_end(name.end()) if name else self.find(">", begin)
                if end == len(self.page):
                    return
                at = end + 1
                if not name:
                    yield begin, at, "", "", ""
                    continue
                tag = name[2].lower()
                if not name[1] and tag in _NEVER_TEXT and self.page[end - 1] != "/":
                    closed = self.find_end_tag(tag, at)
                    # Without an end tag a script takes the rest of the page, other elements nothing.
                    at = closed if closed < len(self.page) or tag in ("script", "style") else at
                yield begin, at, name[1], tag, self.page[name.end() : end]
            else:
                at = begin + 1


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    tokens: list[str]
    place: int = 0
    children: list[int] = field(default_factory=list)
    characters: int = 0
    linked: int = 0
    stops: int = 0
    runs: int = 0
    begin: int = 0  #: characters of text before the element


def read_page(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The block elements of a page in order, and its runs of text with the element that holds them."""
    elements = [Element("html", -1, 0, [])]
    open_elements, open_tags, runs, parts = [0], Counter(["html"]), [], []
    at, link, control, seen = 0, 0, False, 0

    def end_run() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            runs.append((open_elements[-1], text))
            elements[open_elements[-1]].runs += 1

    def add(text: str) -> None:
        nonlocal seen
        # A head needs no end tag. All it may hold is hidden by itself or is white space, which is no text of the page.
        if not control and (text if len(elements) > 1 else text.strip()):
            parts.append(text)
            length = len(text) - text.isspace() * len(text)
            own = elements[open_elements[-1]]
            own.characters += length
            own.linked += length if link else 0
            own.stops += text.count(". ") + text.count(", ") + text.endswith(".")
            seen += length

    def leave() -> None:
        open_tags[elements[open_elements.pop()].tag] -= 1

    for begin, end, closing, tag, attributes in _Markup(page).tags():
        add(page[at:begin])
        at = end
        if tag in _CONTROLS:
            control = not closing
        elif tag == "a":
            link = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        if tag not in _BLOCKS:
            continue
        end_run()
        link, control = 0, False
        if closing:
            if open_tags[tag] and tag != "html":
                while elements[open_elements[-1]].tag != tag:
                    leave()
                leave()
            continue
        if tag == "hr" or tag == "html":
            continue
        last = elements[open_elements[-1]].tag
        if last == "p" or last in _CLOSED_BY.get(tag, ()):
            leave()
        parent = open_elements[-1]
        names = " ".join("".join(groups) for groups in _NAMING.findall(attributes))
        # The body holds everything, and its names tell of the page as a whole.
        tokens = [] if tag == "body" else [f"<{tag}>", *name_words(names)]
        own = Element(tag, parent, len(open_elements), tokens, len(elements[parent].children), begin=seen)
        elements[parent].children.append(len(elements))
        open_elements.append(len(elements))
        open_tags[tag] += 1
        elements.append(own)
    add(page[at:])
    end_run()
    return elements, runs


def describe(elements: list[Element], meaning: dict[str, float]) -> np.ndarray:
    """Features of every element. ``meaning`` has the log odds that each naming word speaks for the article."""
    sums = [[e.characters, e.linked, e.stops, e.runs, e.tag in _HEADINGS, e.tag == "h1", e.tag == "p"] for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        up = sums[elements[i].parent]
        for k, value in enumerate(sums[i]):
            up[k] += value
    page_text = sums[0][0] + 1
    around = [(0.0, 0.0)] * len(elements)
    rows = []
    for i, e in enumerate(elements):
        text, linked, stops, runs, headings, titles, paragraphs = sums[i]
        of_page = text / page_text
        odds = [meaning.get(t, 0.0) for t in e.tokens] or [0.0]
        # What holds most of the page's text is a frame around it, whatever its name.
        low, high = min(odds) * (of_page < 0.7), max(odds)
        outer_low, outer_high = around[e.parent] if e.parent >= 0 else (0.0, 0.0)
        around[i] = min(low, outer_low), max(high, outer_high)
        up = sums[e.parent] if e.parent >= 0 else sums[i]
        siblings = len(elements[e.parent].children) if e.parent >= 0 else 1
        rows.append(
            (
                low, high, outer_low, outer_high, text / (runs + 1), linked / (text + 1), stops / (text + 1), text, of_page,
                text / (up[0] + 1), e.begin / page_text, headings, titles, paragraphs, runs, up[1] / (up[0] + 1),
                up[2] / (up[3] + 1), up[5], e.depth, e.place, siblings,
            )
        )
    return np.array(rows, float)


def chosen(elements: list[Element], odds: np.ndarray) -> list[bool]:
    """Which elements stay, so that none stays within one that does not."""
    best = odds.tolist()
    inner = [0.0] * len(elements)
    for i in range(len(elements) - 1, 0, -1):
        best[i] += inner[i]
        inner[elements[i].parent] = max(inner[elements[i].parent], best[i])
    stays = [True] * len(elements)
    for i in range(1, len(elements)):
        stays[i] = stays[elements[i].parent] and best[i] > 0
    return stays


# Layout names used on many sites, for the article, for what surrounds it, and for either.
_ARTICLE = ["<article>", "<main>", "<article class='post'>", "<div class='article-body'>", "<div id='content'>", "<div class='entry-content'>",
            "<section class='story'>", "<div class='post text'>", "<div role='main'>", "<div class='main'>"]
_AROUND = ["<nav>", "<header>", "<footer>", "<aside>", "<form>", "<div class='ad'>", "<div class='ads banner'>", "<div class='advert'>",
           "<div class='sponsor promo'>", "<div class='sidebar'>", "<div class='sidebar widget'>", "<div id='menu'>", "<ul class='menu'>",
           "<div class='breadcrumb'>", "<div class='cookie notice'>", "<div class='consent banner'>", "<div class='newsletter subscribe'>",
           "<div class='related'>", "<div class='share social'>", "<div class='login form'>", "<div id='footer'>", "<div id='header'>",
           "<div class='notice'>", "<div class='copyright'>", "<div class='pagination'>", "<div class='search form'>"]
_COMMENTS = ["<div class='comments'>", "<section id='comments'>", "<div class='comment reply'>", "<ol class='comment-list'>",
             "<div id='disqus_thread'>", "<div class='responses discussion'>"]
_NEUTRAL = ["<div>", "<div>", "<div>", "<section>", "<div class='row'>", "<div class='col'>", "<div class='box'>", "<div class='inner wrap'>",
            "<div class='container'>", "<div class='block'>"]


def example_page(rng: np.random.Generator) -> str:
    """A made-up page for training. Words of the article consist of the letter m, all others of the letter x."""

    def sentence(letter: str, words: int) -> str:
        stops = rng.choice(["", "", "", "", ".", ","] if rng.random() < 0.8 else [""], words)
        return " ".join(letter * int(k) + stop for k, stop in zip(rng.integers(1, 10, words), stops, strict=True))

    def inside(opening: str, content: str) -> str:
        return f"{opening}{content}</{re.match('<([a-z]+)', opening)[1]}>"

    def one_of(openings: list[str]) -> str:
        return openings[rng.integers(len(openings))]

    def several(make: Callable[[], str], low: int, high: int, between: str = "") -> str:
        return between.join(make() for _ in range(rng.integers(low, high)))

    def link(letter: str = "x", words: int = 2) -> str:
        return f"<a href='/{letter}'>{sentence(letter, words)}</a>"

    def around() -> str:
        kind = rng.integers(6)
        if kind == 0:
            return inside(one_of(_AROUND), f"<ul>{several(lambda: f'<li>{link()}</li>', 2, 9)}</ul>")
        if kind == 1:
            return inside(one_of(_AROUND), several(lambda: f"<p>{sentence('x', int(rng.integers(2, 50)))}</p>", 1, 5))
        if kind == 2:
            return inside(one_of(_AROUND), several(lambda: f"<div>{sentence('x', int(rng.integers(2, 30)))}</div>", 1, 4))
        if kind == 3:
            return inside(one_of(_AROUND), sentence("x", int(rng.integers(2, 30))))
        # Menus and adverts that only their links give away.
        return inside(one_of(_NEUTRAL), several(link, 1, 6, one_of([" ", " | ", "<br>"])))

    def comments() -> str:
        def comment() -> str:
            author = one_of([link("x", 1), f"<b>{sentence('x', 1)}</b>", ""])
            said = f"<p>{sentence('x', int(rng.integers(3, 40)))}</p>"
            return inside(one_of(["<li>", "<div class='post'>", "<div>"]), author + said + link("x", 1) * int(rng.integers(2)))

        title = f"<h3>{sentence('x', 2)}</h3>" if rng.random() < 0.5 else ""
        return inside(one_of(_COMMENTS), title + several(comment, 1, 7))

    def article() -> str:
        title = f"<h1>{sentence('m', int(rng.integers(1, 12)))}</h1>" if rng.random() < 0.8 else ""
        parts = [f"<header>{title}</header>" if title and rng.random() < 0.3 else title]
        for _ in range(rng.integers(1, 9)):
            kind = rng.integers(15)
            words = int(np.exp(rng.uniform(0, 6)))
            if kind in (0, 1):
                items = several(lambda: f"<li>{sentence('m', int(rng.integers(1, 15)))}</li>", 2, 6)
                parts.append(inside(one_of(["<ul>", "<ol>"]), items))
            elif kind == 2:
                parts.append(inside(one_of(["<h2>", "<h2>", "<h3>"]), sentence("m", int(rng.integers(1, 8)))))
            elif kind == 3:
                parts.append(f"<blockquote>{inside(one_of(['<p>', '<div>']), sentence('m', words))}</blockquote>")
            elif kind == 4:
                parts.append(around())
            elif kind == 5:
                parts.append(f"<div>{sentence('m', words)}</div>")
            elif kind == 6:
                parts.append(f"<table><tr><td>{sentence('m', 2)}</td><td>{sentence('m', 3)}</td></tr></table>")
            elif kind == 7:
                parts.append(f"<figure><img src='/m'><figcaption>{sentence('m', int(rng.integers(1, 12)))}</figcaption></figure>")
            else:
                parts.append(f"<p>{sentence('m', words)}{' ' + link('m') if rng.random() < 0.3 else ''}</p>")
        if not title or rng.random() < 0.8:
            return inside(one_of(_ARTICLE), "".join(parts))
        # Without a telling name it is the title and the paragraphs that show what the article is.
        prose = several(lambda: f"<p>{sentence('m', int(rng.integers(10, 80)))}</p>", 2, 6)
        return title + prose if rng.random() < 0.3 else inside(one_of(_NEUTRAL), title + prose + "".join(parts[1:]))

    before = several(around, 0, 5)
    text = article()
    after = (comments() if rng.random() < 0.4 else "") + several(around, 0, 4)
    if rng.random() < 0.3:  # a line that says who runs the site
        after += inside(one_of(["<footer>", "<div>", "<div>"]), sentence("x", int(rng.integers(1, 9))))
    layout = rng.integers(8)
    if layout == 0:
        cells = "".join(f"<td>{part}</td>" for part in (several(link, 1, 6, "<br>"), text))
        body = f"<table><tr><td colspan='2'>{before}</td></tr><tr>{cells}</tr></table>{after}"
    elif layout == 1:
        body = inside("<form method='post'>", before + text + after)
    elif layout == 2:
        body = before + inside(one_of(["<main>", *_NEUTRAL]), text + inside(one_of(_NEUTRAL), around())) + after
    elif layout == 3:
        body = inside(one_of(_NEUTRAL), before + inside(one_of(_NEUTRAL), text) + after)
    else:
        body = before + text + after
    return f"<html><body>{body}</body></html>"


@dataclass
class PageModel:
    meaning: dict[str, float]
    trees: BoostedTrees


def fit_page_model(pages: int = 1000, seed: int = 5) -> PageModel:
    """Fit on example pages. An element is positive if it holds any word of the article."""
    rng = np.random.default_rng(seed)
    read, labels = [], []
    for _ in range(pages):
        elements, runs = read_page(example_page(rng))
        holds = [False] * len(elements)
        for owner, text in runs:
            while owner >= 0 and "m" in text and not holds[owner]:
                holds[owner] = True
                owner = elements[owner].parent
        read.append(elements)
        labels.append(holds)
    seen: dict[str, list[float]] = {}
    for elements, holds in zip(read, labels, strict=True):
        for e, positive in zip(elements, holds, strict=True):
            for token in e.tokens:
                seen.setdefault(token, [1.0, 1.0])[positive] += 1
    meaning = {token: float(np.log(good / bad)) for token, (bad, good) in seen.items()}
    x = np.concatenate([describe(elements, meaning) for elements in read])
    return PageModel(meaning, fit_trees(x, np.concatenate(labels).astype(float)))


def _extractor(model: PageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            read = [read_page(page or "") for page in batch.column("html").to_pylist()]
            odds = model.trees.log_odds(np.concatenate([describe(elements, model.meaning) for elements, _ in read]))
            texts, at = [], 0
            for elements, runs in read:
                stays = chosen(elements, odds[at : at + len(elements)])
                at += len(elements)
                texts.append("\n".join(text for owner, text in runs if stays[owner]))
            columns = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != "html"]
            names = [name for name in batch.schema.names if name != "html"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*names, "text"])

    return extract


def main_texts(pages: DataFrame, model: PageModel, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The article of every page: (page_id, url, text, n_chars), one row for each row.

    The text has one line for each block of the article, white space within a
    block being one space; menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and reader comments are left out. A null or empty
    page, and one without an article, has an empty text.
    """
    kept = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col(html_col).alias("html"))
    texts = kept.mapInArrow(_extractor(model), "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
