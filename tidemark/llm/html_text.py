"""Extracts the main text of web pages by the distribution of text over blocks.

Markup is stripped to one line of text per block. Blocks of menus, forms, adverts and
the like count as empty, as does all outside of an article where a page has one. Sums of
text over a sliding window of lines then surge where the main text begins and dive to
nothing where it ends; text between a surge and its dive is a stretch. The longest stretch
is kept with all others in the same container, and from elsewhere those with a block of prose,
which is one with several words that aren't links.

Defined results: a null or empty page, or one without main text, gives an empty text; markup
that is cut off or not closed is read as far as it goes; other columns pass through untouched.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import read, whole_text

#: Lines whose text is summed up together.
WINDOW = 3
#: Words outside links that make a block prose.
PROSE = 8

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_NEVER = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
_ARTICLE = frozenset(("article", "main"))
#: Elements that hold a whole text; others, such as lists and sections, are parts of one.
_CONTAINER = frozenset(("", "html", "body", "div", "td"))
#: Comments and adverts by class, id or role. They are never taken for the article while the page has other text.
_ADDED = frozenset("""
    ad ads advert adverts advertisement advertisements advertising comment comments commentlist disqus promo promos promotion promotions
    replies reply respond sponsor sponsored sponsors""".split())
#: Names of other parts that aren't the article.
_OTHER = _ADDED | frozenset("""
    breadcrumb breadcrumbs complementary contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup
    related share sharing sidebar social subscribe widget widgets banner""".split())
#: Words that may stand beside these names, as in ``post-comments`` or ``ad-slot``. In ``has-sidebar`` and ``comments-open`` they say something else.
_BESIDE = frozenset("""
    area articles bar block bottom box buttons consent container entry form inner left links list main outer page post posts reader right section
    signup site slot thread top unit user wrap wrapper""".split())


def _names(marks: str, wanted: frozenset[str]) -> bool:
    """Whether a class, id or role among ``marks`` names one of the ``wanted`` parts."""
    for name in marks.lower().replace("_", "-").split():
        parts = [p for p in name.split("-") if p and not p.isdigit()]
        if not wanted.isdisjoint(parts) and all(p in _OTHER or p in _BESIDE for p in parts):
            return True
        if name == "site-header":
            return wanted is _OTHER
    return False


class _Page(HTMLParser):
    """Collects a line of text per block, and the elements in page order; element 0 is the page itself."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags = [""]
        self.parents = [0]
        self.never = [False]  # hidden by its tag or one around it
        self.other = [False]  # marked as other than the article by its own class, id or role
        self.added = [False]  # marked as comments or an advert
        self.article = [False]
        self.open = [0]
        self.count = Counter()  # open elements by tag
        self.lines: list[tuple[str, int]] = []  # text, its element
        self.prose: list[bool] = []  # by line
        self.text: list[str] = []
        self.words = 0  # outside links

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.open[-1]))
            self.prose.append(self.words >= PROSE)
        self.text, self.words = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            self.end_line()
        if tag in _VOID:
            return
        if tag == "p" and self.tags[self.open[-1]] == "p":
            self.open.pop()
            self.count["p"] -= 1
        parent = self.open[-1]
        article = self.article[parent]
        never = tag in _NEVER or tag == "header" and not article or any(k == "hidden" for k, _ in attrs)
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        part = tag not in ("html", "body") and tag not in _ARTICLE
        other = part and _names(marks, _OTHER)
        if other or never and not self.never[parent]:
            self.end_line()
        self.open.append(len(self.tags))
        self.count[tag] += 1
        self.tags.append(tag)
        self.parents.append(parent)
        self.never.append(never or self.never[parent])
        self.other.append(other)
        self.added.append(other and _names(marks, _ADDED))
        self.article.append(article or tag in _ARTICLE)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        # Each step of this search closes an element.
        at = next(i for i in range(len(self.open) - 1, 0, -1) if self.tags[self.open[i]] == tag) if self.count[tag] else None
        e = self.open[at or 0]
        if tag not in _INLINE or self.other[e] or self.never[e] != self.never[self.parents[e]]:
            self.end_line()
        if at is not None:
            self.count.subtract(self.tags[i] for i in self.open[at:])
            del self.open[at:]

    def handle_data(self, data):
        self.text.append(data)
        if not self.count["a"]:
            self.words += len(data.split())

    def hidden(self) -> list[bool]:
        """By element, whether its text is left out. Comments and adverts are left in only if there is nothing else."""
        hidden = self._hidden(self.added)
        return self._hidden([False] * len(self.tags)) if all(hidden[at] for _, at in self.lines) else hidden

    def _hidden(self, always: list[bool]) -> list[bool]:
        """An element with most of the text outside of ``always`` is the article's wrapper, whatever its class says,
        unless the page has its article elsewhere."""
        sizes, holds, out = [0] * len(self.tags), [tag in _ARTICLE for tag in self.tags], self.never[:]
        for i in range(1, len(out)):
            out[i] |= always[i] or out[self.parents[i]]
        for text, at in self.lines:
            sizes[at] += 0 if out[at] else len(text)
        for i in range(len(self.tags) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
            holds[self.parents[i]] |= holds[i] and not out[i]
        for i in range(1, len(out)):
            wrapper = 2 * sizes[i] > sizes[0] and (self.article[i] or holds[i] or not holds[0])
            out[i] |= out[self.parents[i]] or self.other[i] and not wrapper
        return out

    def container(self, elements: list[int]) -> list[bool]:
        """By element, whether it is in the closest container around all of ``elements``."""
        first, last = min(elements), max(elements)
        top = self.parents[first] if first == last else first  # a single block is a paragraph, whatever its tag
        while last != top:  # parents have smaller numbers
            top, last = min(top, last), self.parents[max(top, last)]
        while self.tags[top] not in _CONTAINER:
            top = self.parents[top]
        inside = [False] * len(self.tags)
        for i, parent in enumerate(self.parents):
            inside[i] = i == top or inside[parent]
        return inside


def main_text(html: str | None) -> str:
    """The main text of one page: blocks in page order, joined by a blank."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_line()
    hidden = page.hidden()
    has_article = any(page.article[at] and not hidden[at] for _, at in page.lines)
    lines = ["" if hidden[at] or has_article and not page.article[at] else text for text, at in page.lines]
    sizes = [0] * (WINDOW - 1) + [len(x) for x in lines] + [0] * (WINDOW - 1)
    sums = [sum(sizes[i:i + WINDOW]) for i in range(len(sizes) - WINDOW + 1)]
    stretches, start = [], None
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start = i  # surge: the window's last line is the first with text
        elif not total and start is not None:
            stretches.append([j for j in range(start, min(i, len(lines))) if lines[j]])
            start = None
    if not has_article and len(stretches) > 1:
        lengths = [sum(len(lines[j]) for j in s) for s in stretches]
        inside = page.container([page.lines[j][1] for j in stretches[lengths.index(max(lengths))]])
        stretches = [s for s in stretches if any(inside[page.lines[j][1]] or page.prose[j] for j in s)]
    return " ".join(lines[j] for s in stretches for j in s)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``, in place of any column of that name."""
    extract = F.pandas_udf(lambda html: pd.Series([main_text(h) for h in html], dtype=object), T.StringType())
    return pages.withColumn("text", extract(whole_text(F.col("html"))))


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per page its address, main text and the text's number of characters."""
    return extract_text(read(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
