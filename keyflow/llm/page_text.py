"""Main text of web pages: flat text blocks, judged by a small decision tree.

A page becomes a list of text blocks in page order.  A block is described by its
word count and link density, those of its neighbours, and whether it stands in an
article or in page furniture (menus, adverts, forms, comments and the like).  The
tree is trained on ``LABELLED_BLOCKS`` whenever pages are extracted.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Possessive repeats never go back, so tags of any length take linear time.  The last lines take tags with a stray quote.
ATTRIBUTES = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+"
HIDDEN = "script|style|noscript|template|title|svg|iframe|select|textarea|button"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^<>\"'/]++|/(?!>)|\"[^\"]*+\"|'[^']*+')*+/>"
    rf"|<(?P<hidden>{HIDDEN})\b(?:{ATTRIBUTES}>|[^<>]*>).*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>{ATTRIBUTES})>"
    r"|</?[a-z!?][^<>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
#: Elements that don't end a text block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: Elements whose end tag may be left out: those that each one ends, and the elements that they can't reach beyond.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
FURNITURE = frozenset("aside dialog fieldset footer form menu nav".split())
#: Words in names that tell the state of a page, as in has-sidebar and comments-open, and not what an element is.
STATES = frozenset("has no with without is not show hide open closed enabled disabled on off layout template theme".split())
#: Words in class, id and role that mark furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent"
    " contentinfo cookie cookies copyright disqus footer login masthead menu modal nav navbar navigation newsletter"
    " notice notification popup promo promoted recommended related reply respond share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)

#: Blocks of typical pages, labelled by hand: words and link density of the block, of the one before and of
#: the one after; depth in furniture; in an article; and whether the block is main text.
LABELLED_BLOCKS = [
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (2, 1.0, 1, 1.0, 2, 1.0, 1, 0, 0), (1, 1.0, 2, 1.0, 9, 0.0, 1, 0, 0),
    (9, 0.0, 1, 1.0, 8, 0.0, 1, 0, 0), (14, 0.1, 60, 0.0, 0, 0.0, 1, 0, 0), (45, 0.0, 12, 0.0, 50, 0.0, 1, 0, 0),
    (80, 0.0, 4, 0.0, 30, 0.0, 1, 0, 0), (25, 0.0, 90, 0.0, 70, 0.0, 1, 1, 0), (6, 0.5, 50, 0.0, 40, 0.0, 1, 1, 0),
    (120, 0.0, 80, 0.0, 0, 0.0, 2, 1, 0), (3, 0.0, 30, 0.0, 60, 0.0, 2, 1, 0), (60, 0.02, 3, 0.0, 3, 0.0, 2, 0, 0),
    (8, 0.0, 9, 0.0, 70, 0.0, 0, 1, 1), (70, 0.0, 8, 0.0, 90, 0.0, 0, 1, 1), (90, 0.05, 70, 0.0, 1, 0.0, 0, 1, 1),
    (1, 0.0, 90, 0.0, 1, 0.0, 0, 1, 1), (1, 0.0, 1, 0.0, 14, 0.1, 0, 1, 1), (3, 1.0, 40, 0.0, 60, 0.0, 0, 1, 1),
    (15, 0.6, 3, 1.0, 20, 0.0, 0, 1, 1), (5, 0.0, 2, 1.0, 3, 1.0, 0, 1, 1), (300, 0.01, 5, 0.0, 0, 0.0, 0, 1, 1),
    (2, 1.0, 1, 1.0, 3, 1.0, 0, 0, 0), (4, 0.75, 2, 1.0, 5, 0.8, 0, 0, 0), (30, 0.9, 2, 1.0, 60, 0.0, 0, 0, 0),
    (12, 0.6, 50, 0.0, 2, 1.0, 0, 0, 0), (3, 0.0, 2, 1.0, 4, 1.0, 0, 0, 0), (6, 0.0, 1, 1.0, 2, 0.5, 0, 0, 0),
    (5, 0.0, 3, 0.0, 4, 0.0, 0, 0, 0), (7, 0.0, 80, 0.0, 0, 0.0, 0, 0, 0), (2, 0.0, 3, 0.0, 2, 1.0, 0, 0, 0),
    (55, 0.0, 6, 0.0, 70, 0.0, 0, 0, 1), (70, 0.1, 55, 0.0, 40, 0.0, 0, 0, 1), (40, 0.2, 70, 0.1, 7, 0.0, 0, 0, 1),
    (18, 0.0, 40, 0.0, 60, 0.0, 0, 0, 1), (22, 0.0, 2, 1.0, 3, 1.0, 0, 0, 1), (6, 0.0, 3, 1.0, 55, 0.0, 0, 0, 1),
    (9, 0.0, 60, 0.0, 45, 0.0, 0, 0, 1), (200, 0.05, 0, 0.0, 0, 0.0, 0, 0, 1), (16, 0.1, 5, 0.0, 30, 0.0, 0, 0, 1),
]


def train_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree that splits by Gini impurity: (column, limit, at most the limit, above it), or a label."""
    if labels.all() or not labels.any():
        return bool(labels[0])
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(p.sum() * (1 - p.mean()) for p in (labels[low], labels[~low]))
            if best is None or impurity < best[0]:
                best = impurity, column, float(limit), low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, column, limit, low = best
    return column, limit, train_tree(rows[low], labels[low]), train_tree(rows[~low], labels[~low])


def is_main(tree: tuple | bool, block: tuple) -> bool:
    while not isinstance(tree, bool):
        column, limit, low, high = tree
        tree = low if block[column] <= limit else high
    return tree


def _marks(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is page furniture; a header inside an article belongs to it."""
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main") or "=" not in attributes:
        return False
    marks = {"comment", "comments", "reply"} if tag == "article" else FURNITURE_NAMES
    for name in " ".join(NAMES.findall(attributes)).lower().split():
        words = set(re.findall("[a-z]+", name))
        if words & marks and not words & STATES:
            return True
    return False


def text_blocks(page: str) -> list[tuple[str, int, int, int, int]]:
    """Text, words, words in links, depth in furniture, and whether it is in an article, for each block."""
    blocks: list[tuple[str, int, int, int, int]] = []
    stack: list[tuple[str, bool]] = []  # open elements that hold blocks, and whether they are furniture
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    words = linked = furniture = article = links = 0

    def leave(tag: str) -> None:
        """Close the innermost element of this name, and those in it."""
        nonlocal furniture, article
        name = None
        while name != tag:
            name, marked = stack.pop()
            is_open[name] -= 1
            furniture -= marked
            article -= name in ("article", "main")

    def end_block() -> None:
        nonlocal words, linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, words, linked, furniture, int(article > 0)))
        parts.clear()
        words = linked = 0

    def add(text: str) -> None:
        nonlocal words, linked
        if text:
            parts.append(text := html.unescape(text))
            count = len(text.split())
            words += count
            linked += count if links else 0

    at = 0
    for match in MARKUP.finditer(page):
        add(page[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "a":
            links = 0 if match["end"] else 1
        if tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE:
            continue
        end_block()
        if tag in EMPTY or match["attributes"].endswith("/"):
            continue
        if not match["end"]:
            if stack and stack[-1][0] == "p":
                leave("p")
            ended, scope = ENDS.get(tag, ((), ()))
            if any(is_open[name] for name in ended):
                within = next((name for name, _ in reversed(stack) if name in ended or name in scope), None)
                if within in ended:
                    leave(within)
            marked = _marks(tag, match["attributes"], article > 0)
            stack.append((tag, marked))
            is_open[tag] += 1
            furniture += marked
            article += tag in ("article", "main")
        elif is_open[tag]:
            leave(tag)
            links = 0
    add(page[at:])
    end_block()
    return blocks


def main_text(page: str, tree: tuple | bool) -> str:
    """The main blocks of a page, joined by empty lines."""
    blocks = text_blocks(page)
    shape = [(0, 0.0), *((words, linked / max(1, words)) for _, words, linked, _, _ in blocks), (0, 0.0)]
    return "\n\n".join(
        text
        for i, (text, _, _, furniture, article) in enumerate(blocks)
        if is_main(tree, (*shape[i + 1], *shape[i], *shape[i + 2], furniture, article))
    )


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; text is empty if a page is null, empty or has no main text."""
    table = np.array(LABELLED_BLOCKS)
    tree = train_tree(table[:, :-1], table[:, -1] == 1)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in batch.column(2)]
            yield pa.record_batch(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
