"""Main text of web pages from the distribution of text over their lines."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)
      |<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:"[^"]*"|'[^']*'|[^'">])*+)>
      |</?[a-zA-Z][^>]*+(?:>|\Z)""",
    re.S | re.X,
)
MARKS = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)

# Elements whose content is no page text, and elements that are never the article.
RAW = frozenset("script style noscript template textarea title svg math iframe object canvas audio video".split())
ASIDE = frozenset("head nav aside footer form button select label dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split()
)
# Words in class, id and role that mark menus, adverts, notices, comments and the like.
NOISE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice notices alert "
    "newsletter subscribe signup login popup modal overlay dialog sidebar complementary menu menubar nav navbar navigation breadcrumb breadcrumbs "
    "toolbar pagination pager footer contentinfo comment comments commentlist disqus respond reply replies share sharing social related "
    "recommended widget search skip hidden".split()
)
# Before such a word in the same name, they tell what an element has or is about, not what it is.
QUALIFIERS = frozenset("with without no not has tag category".split())
ARTICLE = frozenset("article main".split())
# Elements that the next one of the same name, or the end of its parent, closes.
UNCLOSED = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())

WINDOW = 3
SURGE = 80


class Line(NamedTuple):
    text: str
    linked: int
    element: int


class Element(NamedTuple):
    parent: int
    noise: bool
    in_article: bool


def _noise_words(value: str) -> set[str]:
    """Words of a mark that may name what an element is."""
    words = set()
    for name in value.split():
        for word in re.split(r"[^a-z]+", name):
            if word in QUALIFIERS:
                break
            words.add(word)
    return words


def _is_noise(name: str, attrs: str, in_article: bool) -> bool:
    if name in ASIDE or (name == "header" and not in_article):
        return True
    for mark, *values in MARKS.findall(attrs) if attrs else ():
        mark, value = mark.lower(), "".join(values).lower()
        if mark == "hidden" or (mark == "aria-hidden" and value == "true"):
            return True
        words = _noise_words(value)
        if words & NOISE or ("header" in words and not in_article):
            return name not in ("html", "body")
    return False


def page_lines(page: str) -> tuple[list[Line], list[Element]]:
    """Split a page into lines of text at block elements.

    A line knows the number of the element it stands in, and an element that of
    its parent, which is smaller.
    """
    lines: list[Line] = []
    elements = [Element(0, False, False)]
    # Name and element number of each open tag, and whether it is noise within a line, whose text goes.
    open_tags: list[tuple[str, int, bool]] = [("", 0, False)]
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0
    links = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not open_tags[-1][2]:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if links else 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            lines.append(Line(text, linked, open_tags[-1][1]))
        parts.clear()
        linked = 0

    def close_last() -> None:
        open_names[open_tags.pop()[0]] -= 1

    while True:
        tag = TAG.search(page, at)
        add(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag["close"] else 1
        if name == "br":
            add(" ")
        if name in RAW:
            if not tag["close"] and not tag["attrs"].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}[\s/>]", re.I).search(page, at)
                at = end.start() if end else len(page)
            continue
        if name not in INLINE:
            end_line()
        if tag["close"]:
            if open_names[name] > 0:
                while open_tags[-1][0] != name:
                    close_last()
                close_last()
        elif name not in VOID:
            if open_tags[-1][0] in UNCLOSED and (open_tags[-1][0] == name or (open_tags[-1][0] == "p" and name not in INLINE)):
                close_last()
            _, parent, muted = open_tags[-1]
            in_article = elements[parent].in_article or name in ARTICLE
            noise = _is_noise(name, tag["attrs"], in_article)
            if noise or name not in INLINE:
                elements.append(Element(parent, noise, in_article))
                open_tags.append((name, len(elements) - 1, muted or (noise and name in INLINE)))
                open_names[name] += 1
    end_line()
    return lines, elements


def _without_noise(lines: list[Line], elements: list[Element]) -> list[Line]:
    """Lines outside all marked elements.

    If hardly any text is left, the marked element with most text is the page's
    body after all, such as a form around everything; its own mark is ignored.
    """
    ignored: set[int] = set()
    while True:
        outermost = [0] * len(elements)
        for number, e in enumerate(elements[1:], 1):
            outermost[number] = outermost[e.parent] or (number if e.noise and number not in ignored else 0)
        held: Counter[int] = Counter()
        for line in lines:
            held[outermost[line.element]] += max(0, len(line.text) - line.linked)
        left = held.pop(0, 0)
        body, size = held.most_common(1)[0] if held else (0, 0)
        if left >= SURGE or 20 * left >= size:
            return [x for x in lines if not outermost[x.element]]
        ignored.add(body)


def main_text(page: str | None) -> str:
    """The article of a page: one line per block, joined by line breaks.

    Text lengths without links are summed over windows of ``WINDOW`` lines.
    Text reaches from each surge of these sums to the next dive, where they
    fall below a threshold.  If such stretches lie in article elements, these
    elements are the main text, but for those with far less text than the
    fullest.  Otherwise it is the element that holds all stretches; its short
    lines stay, and link lists outside the stretches go.
    """
    lines, elements = page_lines(page or "")
    lines = _without_noise(lines, elements)
    if not lines:
        return ""
    plain = np.array([max(0, len(x.text) - x.linked) for x in lines])
    sums = np.convolve(plain, np.ones(WINDOW, int))[WINDOW - 1 :]
    high = np.flatnonzero(sums >= min(SURGE, max(1, sums.max() / 4)))
    between = np.zeros(len(lines) + WINDOW, bool)
    for k in range(WINDOW):
        between[high + k] = True
    between = between[: len(lines)] & (plain > 0)
    if not between.any():
        between[:] = True

    # Article elements: the outermost of each line, and how much text each holds.
    article = [0] * len(elements)
    for number, e in enumerate(elements[1:], 1):
        article[number] = article[e.parent] or (number if e.in_article else 0)
    held: Counter[int] = Counter()
    for line, n, inside in zip(lines, plain.tolist(), between.tolist()):
        if inside and article[line.element]:
            held[article[line.element]] += n
    if held:
        least = max(held.values()) / 4
        return "\n".join(x.text for x in lines if held[article[x.element]] >= max(1, least))

    below = [0] * len(elements)
    for line, inside in zip(lines, between.tolist()):
        below[line.element] += inside
    for number in range(len(elements) - 1, 0, -1):
        below[elements[number].parent] += below[number]
    holder = max(number for number, n in enumerate(below) if n == below[0])
    within = [holder == 0] * len(elements)
    for number, e in enumerate(elements[1:], 1):
        within[number] = within[e.parent] or number == holder
    return "\n".join(x.text for x, inside in zip(lines, between.tolist()) if within[x.element] and (inside or 2 * x.linked < len(x.text)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Null or empty pages, and
    pages without text, give an empty text.  Broken and cut-off markup is read
    as far as it goes.  Every row is read by itself, repeated or not; further
    columns are left out.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
