"""Main text of web pages by the maximum-scoring subsequence of words and tags.

A page is a sequence of words, which score above zero, and tags, which score below it. The weights come
from labelled pages: pages whose markup says where the article is. The best contiguous region, found by
one scan, is the article; what inside it belongs to menus, adverts, forms, comments and the like is left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import text_function

#: Most labelled pages that weights are learned from.
SAMPLE_PAGES = 1000
TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|select|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-z][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that hold no article text, and words in a class, id or role that say the same.
ASIDE = frozenset("nav footer aside form button dialog menu".split())
MARKS = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent"""
    r"""|notices?|alert|popup|modal|sidebar|menu|nav\w*|breadcrumbs?|footer|header|masthead|comments?|disqus|replies"""
    r"""|share|sharing|social|related|newsletter|subscribe|login|search)(?![a-z])""",
    re.IGNORECASE,
)
#: The id of a heading is an anchor named after its words ("related-work") and says nothing about its place.
HEADINGS, ANCHOR = frozenset("h1 h2 h3 h4 h5 h6".split()), re.compile(r"""\bid\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
LABELS = frozenset(("article", "main"))
#: An article element with no more than this share of the page's words only points to another page.
TEASER = 0.1
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header"
    " hr html li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = frozenset("br td th".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
PAGE = {"text": "string"}


@dataclass(frozen=True)
class PageWeights:
    """Score of a word, scores of tags by name, and the score of any other tag."""

    word: float = 1.0
    tags: dict[str, float] = field(default_factory=dict)
    other: float = -0.25


def page_items(page: str) -> list[tuple[str, str]]:
    """Tags (name, with / in front if closing) and texts ("" and the text) outside of what is never article text.

    "aside" stands for an element that is left out. It also stands before one that looks like it but holds the article.
    """
    tags, texts, before, at = [], [], [0], 0
    ends, opened = {}, defaultdict(list)
    for m in TOKENS.finditer(page):
        texts.append(page[at:m.start()])
        before.append(before[-1] + len(texts[-1].split()))
        at, name = m.end(), (m[3] or "").lower()
        if m[2] and opened[name]:
            ends[opened[name].pop()] = len(tags)
        elif name and not m[2] and name not in VOID and not m[4].endswith("/"):
            opened[name].append(len(tags))
        tags.append((name, m[2], m[4]))
    texts.append(page[at:])
    holds_article = _article_test(tags, ends, before, before[-1] + len(texts[-1].split()))
    items, i, labelled = [], 0, 0
    while i < len(tags):
        if texts[i]:
            items.append(("", texts[i]))
        name, closing, attributes = tags[i]
        if attributes and name in HEADINGS:
            attributes = ANCHOR.sub("", attributes)
        if i in ends and name not in ("html", "body") and (
            name in ASIDE or name == "header" and labelled <= 0 or attributes and MARKS.search(attributes)
        ):
            items.append(("aside", ""))
            if not holds_article(i):
                i = ends[i] + 1
                continue
        if name:
            labelled += (-1 if closing else 1) * (name in LABELS)
            items.append((("/" if closing else "") + name, ""))
        i += 1
    if texts[i]:
        items.append(("", texts[i]))
    return items


def _article_test(tags: list[tuple], ends: dict[int, int], before: list[int], total: int) -> Callable[[int], bool]:
    """Whether the element that starts at a tag is or contains the article, or most words of a page without one beside it.

    ``ends`` has the end tag of each start tag, ``before`` the words before each tag at the next place.
    """
    def words(i: int) -> int:
        return before[ends[i] + 1] - before[i + 1]

    articles = []
    for label in LABELS:
        longest = max((i for i in ends if tags[i][0] == label), key=words, default=None)
        if longest is not None and words(longest) > TEASER * total:
            articles.append((longest, ends[longest]))

    def test(i: int) -> bool:
        end = ends[i]
        return any(i <= a and b <= end for a, b in articles) or (
            tags[i][0] not in ASIDE - {"form"} and 2 * words(i) > total and not any(b < i or end < a for a, b in articles)
        )

    return test


def learn_weights(pages: Iterable[str | None]) -> PageWeights:
    """Log-odds of words and tags inside and outside of the article on pages that mark it up."""
    inside, outside = Counter(), Counter()
    for page in pages:
        items = page_items(page or "")
        marks = [i for i, (name, _) in enumerate(items) if name.lstrip("/") in LABELS]
        if len(marks) < 2:
            continue
        for i, (name, text) in enumerate(items):
            if name.lstrip("/") not in LABELS:
                (inside if marks[0] < i < marks[-1] else outside)[name] += 1 if name else len(text.split())
    if not inside:
        return PageWeights()
    n, m = sum(inside.values()), sum(outside.values())

    def odds(name: str) -> float:
        return math.log((inside[name] + 0.5) / (n + 1)) - math.log((outside[name] + 0.5) / (m + 1))

    return PageWeights(
        word=min(3.0, max(0.5, odds(""))),
        tags={t: max(-10.0, min(-0.05, odds(t))) for t in {*inside, *outside} if t},
    )


def main_text(page: str | None, weights: PageWeights) -> str:
    """Text of the best region: blocks in page order, one to a line; empty if the page has no words."""
    items = page_items(page or "")
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (name, text) in enumerate(items):
        if total <= 0:
            total, start = 0.0, i
        total += weights.word * len(text.split()) if not name else weights.tags.get(name, weights.other)
        if total > best:
            best, region = total, (start, i + 1)
    parts = []
    for name, text in items[region[0]:region[1]]:
        kind = name.lstrip("/")
        parts.append(text if not name else "\0" if kind in BLOCKS or kind == "aside" else " " if kind in SPACES else "")
    blocks = (" ".join(html.unescape(b).split()) for b in "".join(parts).split("\0"))
    return "\n".join(b for b in blocks if b)


def labelled_pages(pages: DataFrame) -> list[str]:
    """At most ``SAMPLE_PAGES`` pages that mark up their article, by a hash of ``page_id``."""
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]"))
    chosen = marked.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES).distinct()
    found = marked.select("page_id", "html").join(F.broadcast(chosen), "page_id").orderBy("page_id", "html")
    return [r["html"] for r in found.collect()]


def extract_main_text(page: Column, weights: PageWeights) -> Column:
    """Article text of each page; empty for null, empty and wordless pages."""
    return text_function(page, PAGE, lambda: lambda value: (main_text(value, weights),))["text"]
