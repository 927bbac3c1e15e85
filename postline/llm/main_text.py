"""The main text of web pages, by text-to-tag ratio.

Parser events turn a page into lines, one per block element. A line's ratio is
its text length over its number of tags. The ratios are smoothed with a Gaussian
window, and lines over a threshold form the clusters that carry the content. The
element around those clusters is the article; its short lines belong to it too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.tables import table

#: Elements that start and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that can hold the article.
HOLDERS = frozenset("article body div main section table tbody td tr".split())
ARTICLES = frozenset(["article", "main"])
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never content.
SKIPPED = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title video audio".split()
)
#: Words in class, id or role that mark an element as page furniture.
MARKS = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted "
    "related replies responses share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say a marked header belongs to the article.
OWN = frozenset("article content entry post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CELLS, _ROWS = frozenset(["td", "th"]), frozenset("table tbody tfoot thead".split())
#: What the start of an element ends when its end tag is left out, and how far out that reaches.
IMPLIED = {
    "li": (frozenset(["li"]), BLOCKS - {"li", "div", "p", "address"}),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "td": (_CELLS, _ROWS | {"tr"}),
    "th": (_CELLS, _ROWS | {"tr"}),
    "tr": (frozenset(["tr"]), _ROWS),
    "option": (frozenset(["option"]), frozenset(["select"])),
}
NAME_PART = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
SIGMA, RADIUS = 1.0, 2


class _Lines(HTMLParser):
    """Lines as [text parts, tags, link characters, innermost holder]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.opened: Counter[str] = Counter()
        self.skipping = 0
        self.holders: list[int] = [0]
        #: The holder around each holder. Inner ones have higher numbers.
        self.parents: list[int] = [0]
        self.articles: set[int] = set()
        self.lines: list[list] = []
        self.fresh()

    def fresh(self) -> None:
        self.line = [[], 0, 0, self.holders[-1]]
        self.lines.append(self.line)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.close_implied(tag)
            self.fresh()
        self.line[1] += 1
        if tag in VOID:
            if tag == "br":
                self.line[0].append(" ")
            return
        within = any(self.opened[t] for t in ARTICLES)
        skipped = tag in SKIPPED or (tag == "header" and not within)
        if not skipped and attrs and tag not in ("html", "body", "article", "main"):
            skipped = any(name == "hidden" or (value and _is_mark(tag, name, value, within)) for name, value in attrs)
        self.open.append((tag, skipped))
        self.opened[tag] += 1
        self.skipping += skipped
        if tag in HOLDERS:
            self.parents.append(self.holders[-1])
            self.holders.append(len(self.parents) - 1)
            if tag in ARTICLES:
                self.articles.add(self.holders[-1])
            self.line[3] = self.holders[-1]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Outside XML, ``<![...`` is a comment up to the next ``>``, whatever it says."""
        return self.parse_bogus_comment(i)

    def close_implied(self, tag: str) -> None:
        """End the elements that the start of ``tag`` ends without an end tag."""
        ended, bounds = IMPLIED.get(tag, (frozenset(), BLOCKS))
        for names, stops in ((frozenset(["p"]), BLOCKS), (ended, bounds)):
            if not any(self.opened[name] for name in names):
                continue
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in names:
                    self.pop(at)
                    break
                if self.open[at][0] in stops:
                    break

    def pop(self, at: int) -> None:
        for tag, skipped in self.open[at:]:
            self.skipping -= skipped
            self.opened[tag] -= 1
            if tag in HOLDERS:
                self.holders.pop()
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        self.line[1] += 1
        for at in range(len(self.open) - 1, -1, -1) if self.opened[tag] else ():
            if self.open[at][0] == tag:
                self.pop(at)
                break
            # An inline end tag doesn't reach out of the block it stands in.
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:
                break
        if tag in BLOCKS:
            self.fresh()

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.line[0].append(data)
            if self.opened["a"]:
                self.line[2] += len(data)


def _is_mark(tag: str, name: str, value: str, within: bool) -> bool:
    """Whether an attribute marks an element as page furniture."""
    if name not in ("class", "id", "role"):
        return False
    if within and name == "id" and (tag in HEADINGS or tag == "section"):
        # Site generators make these ids from the words of headings.
        return tag not in HEADINGS and value.lower() in MARKS
    for part in value.split():
        words = {word.lower() for word in NAME_PART.findall(part)}
        # An article's own header holds its title.
        if words & (MARKS - {"header"} if within or words & OWN else MARKS):
            return True
    return False


def main_text(html: str | None) -> str:
    """The article's blocks, joined by an empty line; "" if the page has none."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = []
    for parts, tags, linked, holder in parser.lines:
        text = " ".join("".join(parts).split())
        lines.append((text, tags, linked, holder))
    sizes = np.array([len(t) for t, *_ in lines], dtype=float)
    if not sizes.any():
        return ""
    # Link text says where to go, not what the page is about.
    ratios = np.maximum(sizes - [x[2] for x in lines], 0) / [max(1, x[1]) for x in lines]
    weights = np.exp(-0.5 * (np.arange(-RADIUS, RADIUS + 1) / SIGMA) ** 2)
    smooth = np.convolve(ratios, weights / weights.sum())[RADIUS:-RADIUS]
    chosen = (smooth > smooth.std()) & (sizes > 0)
    if not chosen.any():
        chosen = sizes > 0
    parents = parser.parents
    inside, whole, links = ([0] * len(parents) for _ in range(3))
    for (text, _, linked, holder), take in zip(lines, chosen.tolist(), strict=True):
        inside[holder] += len(text) * take
        whole[holder] += len(text)
        links[holder] += min(linked, len(text))
    for holder in range(len(parents) - 1, 0, -1):
        for counts in (inside, whole, links):
            counts[parents[holder]] += counts[holder]
    articles = sorted(parser.articles)
    if articles:
        # The article element with most content, and those beside it that aren't mere links.
        best = max(articles, key=lambda h: (inside[h], h))
        kept = {h for h in articles if h == best or (parents[h] == parents[best] and 2 * links[h] < whole[h])}
    else:
        # The innermost element with all content, widened to titles, intros and short sections
        # around it until the text that would be added is mostly links.
        best = max(h for h in range(len(parents)) if inside[h] == inside[0])
        while (around := parents[best]) and 2 * (links[around] - links[best]) <= whole[around] - whole[best]:
            best = around
        kept = {best}
    for holder in range(1, len(parents)):
        if parents[holder] in kept:
            kept.add(holder)
    return "\n\n".join(text for text, _, _, holder in lines if text and holder in kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns in ``keep``, and the main ``text`` of each page.

    Menus, headers, footers, sidebars, notices, adverts, forms, reader comments,
    scripts and styles are left out. Character references are decoded, white
    space in a block becomes one space, and blocks are joined by two line breaks.
    Null, empty and wholly empty-looking pages give an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])

    rows = pages.select(*keep, F.col(html_col).cast("string").alias("text"))
    return rows.mapInArrow(extract, rows.schema)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the table ``pages``."""
    found = extract_main_text(table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
