"""Extract the main text of web pages by tag-path ratios.

Blocks of text that share a path of tags from the root are judged together: an
article's paragraphs are long and punctuated as a whole, however short one of
them is, while menus and notices are not.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame

#: Comments, elements without readable content, and single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Tags that do not break a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that an opening tag of the same kind, or another block, ends.
CLOSED_BY = {
    "p": frozenset(
        "p div ul ol dl table section article aside nav header footer form main h1 h2 h3 h4 h5 h6 "
        "blockquote pre figure hr address fieldset".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}
#: Elements that do not hold the article's text; a form may, if it holds most of the page's.
APART = frozenset("head nav footer aside form button select dialog menu".split())
#: Words in a class, id or role that set an element apart from the article.
APART_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|gdpr|popup|modal"
    r"|newsletter|subscribe|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|footer|header|masthead"
    r"|comments?|disqus|repl(?:y|ies)|respond|related|recommended|share|sharing|social|complementary"
    r"|contentinfo|search|login|signup|pagination|pager|toolbar|widget|skip)(?:$|[\s_-])",
    re.I,
)
#: Names that speak of the page's layout, or of an article's own header.
LAYOUT_NAME = re.compile(r"(?:has|no|with|without)[_-]|(?:entry|post|article|story|content)[_-]+header$", re.I)
#: Elements that hold the article, and those that are never set apart.
ARTICLE = frozenset(["article", "main"])
WHOLE = ARTICLE | {"html", "body"}
PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")


def set_apart(tag: str, attributes: str, path: list[str]) -> int:
    """2 if an element never holds the article, 1 if it does only when it holds most of the page, else 0."""
    inside = bool(ARTICLE & {*path})
    if tag in WHOLE or (tag == "header" and inside):
        return 0
    if tag == "form":
        return 1
    if tag in APART or tag == "header":
        return 2
    names = " ".join(filter(None, (x for m in NAMED.findall(attributes) for x in m)))
    return int(any(APART_NAME.search(name) for name in names.split() if not LAYOUT_NAME.match(name)))


def blocks(html: str) -> list[tuple[tuple[str, ...], tuple[int, ...], str]]:
    """Tag path, numbers of the elements on it and text of each block that no element sets apart."""
    path: list[str] = []
    numbers: list[int] = []
    apart: list[int] = []
    text: list[str] = []
    found_blocks = []
    above: dict[int, set[int]] = {}
    last = opened = 0

    def flush() -> None:
        content = " ".join(unescape("".join(text)).split())
        text.clear()
        if content and 2 not in apart:
            found_blocks.append((tuple(path), tuple(numbers), content))

    for found in MARKUP.finditer(html):
        text.append(html[last : found.start()])
        last = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            text.append(" ")
            continue
        flush()
        if found["end"]:
            if tag in path:
                keep = len(path) - 1 - path[::-1].index(tag)
                del path[keep:], numbers[keep:], apart[keep:]
        elif tag not in VOID:
            if path and tag in CLOSED_BY.get(path[-1], ()):
                path.pop()
                numbers.pop()
                apart.pop()
            apart.append(set_apart(tag, found["attributes"], path))
            path.append(tag)
            opened += 1
            numbers.append(opened)
            if apart[-1] == 1:
                above[opened] = {*numbers}
    text.append(html[last:])
    flush()

    held: dict[int, int] = defaultdict(int)
    articles: dict[int, set[int]] = {}
    for tags, elements, content in found_blocks:
        for element in elements:
            held[element] += len(content)
        for tag, element in zip(tags, elements):
            if tag in ARTICLE:
                articles[element] = {*elements[: elements.index(element)]}
    half = sum(len(content) for *_, content in found_blocks) / 2
    # Long comments beside an article stay apart, though they may hold most of the text.
    dropped = {
        element
        for element, around_it in above.items()
        if held[element] <= half or any(a not in around_it and element not in outer for a, outer in articles.items())
    }
    return [block for block in found_blocks if dropped.isdisjoint(block[1])]


def around(path: tuple[str, ...]) -> tuple[str, ...]:
    """The article that ``path`` lies in, or else the element around it."""
    for depth in range(len(path) - 1, 0, -1):
        if path[depth - 1] in ("article", "main"):
            return path[:depth]
    return path[:-1]


def container(good: list[tuple[tuple[str, ...], tuple[int, ...], str]]) -> int | None:
    """The article around most text of the ``good`` blocks, or else the smallest element around it."""
    held: dict[int, int] = defaultdict(int)
    for _, elements, text in good:
        for element in elements:
            held[element] += len(text)
    half = sum(len(text) for *_, text in good) / 2
    most = [element for element, length in held.items() if length > half]
    articles = [e for path, elements, _ in good for tag, e in zip(path, elements) if tag in ARTICLE and held[e] > half]
    # Elements are numbered as they open, so the innermost has the highest number.
    return max(articles or most, default=None)


def main_text(html: str | None, threshold: float = 0.15) -> str:
    """The main text of a page: its content blocks in order, joined by spaces.

    Text length and punctuation per block are taken for every tag path, and
    smoothed with those of the article or other element around it, so that
    headings go with their article.  Their product finds the article: the element that
    holds most text of paths from ``threshold`` of the page's best on.  All its blocks
    are kept, short ones too; elsewhere, those of other paths are left out.  Null, empty
    and textless pages give "".
    """
    page = blocks(html or "")
    found = [(path, text) for path, _, text in page]
    sums: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    wider: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, text in found:
        marks = len(PUNCTUATION.findall(text))
        for total in (sums[path], wider[around(path)]):
            for i, value in enumerate((1, len(text), marks)):
                total[i] += value

    def ratio(path: tuple[str, ...]) -> float:
        n, length, marks = (own + more for own, more in zip(sums[path], wider[around(path)]))
        return length / n * (1 + marks / n)

    ratios = {path: ratio(path) for path, _ in found}
    least = threshold * max(ratios.values(), default=0)
    good = [ratios[path] >= least for path, _ in found]
    inside = container([block for block, is_good in zip(page, good) if is_good])
    return " ".join(text for (_, elements, text), is_good in zip(page, good) if is_good or inside in elements)


def extract(pages: DataFrame, html: Column, name: str = "text") -> DataFrame:
    """Add the main text of ``html`` to ``pages`` as column ``name``."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn(name, text(html))
