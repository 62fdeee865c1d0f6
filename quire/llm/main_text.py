"""The main text of web pages, from ratios over tag paths.

Every piece of text hangs on a path of tags from the root of its page.  Text
length and punctuation are added up per path and divided by the number of
pieces; prose has long pieces with punctuation, menus have neither.  The two
ratios are fused, and smoothed over the page's tree by adding them up in every
enclosing element.  The content is the page's article or main element, or else
the innermost element that still holds nearly all of the score, so short
headings and one-word paragraphs inside it stay.  Elements beside it with
headings or sentences of their own belong to it too.  Elements that a page
itself names as something else (navigation, adverts, comments, forms) never
count.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import map_batches

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)"""
    r"""|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<attrs2>[^>]*)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

MAX_DEPTH = 512  # text of deeper elements hangs on the path of the last one above

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Their content is no text of the page.
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
# Elements that a new one of the same group closes.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table select article section div body main aside nav form header footer".split())
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl blockquote pre table figure".split())

NOT_CONTENT = frozenset("nav footer aside form button select dialog menu svg canvas audio video object head".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
# Words of a class or id that name something other than the article.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe subscription paywall signup login nav navbar "
    "navigation menu menus breadcrumb breadcrumbs pagination pager toolbar sidebar sidebars aside widget widgets "
    "related recommended footer copyright masthead header share sharing social comment comments disqus replies "
    "respond discussion".split())
# Words that name a part of a page's layout, whatever it holds.
LAYOUT = frozenset(
    "area bar block body box button buttons card container content form group holder icon icons inner item items left line link "
    "links list middle module outer panel placeholder post posts right row section slot space thread title tools top unit "
    "wrap wrapper zone bottom center".split())
# Inside an article these name parts of it.
ARTICLE_PARTS = frozenset(("header", "discussion"))


class Element(NamedTuple):
    tag: str
    path: tuple[str, ...]
    skipped: bool
    prose: bool  # inside an article or main element


class Piece(NamedTuple):
    text: str
    block: int
    path: tuple[str, ...]
    prose: bool


def _names_other(names: str, in_article: bool) -> bool:
    """Whether a class or id names something other than the article.

    Inside an article a name counts only if nothing else is in it: share-buttons
    does, share-price may be what the article is about.
    """
    for name in names.split():
        words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        if in_article and (words & ARTICLE_PARTS or words - NAMES - LAYOUT):
            continue
        if words & NAMES:
            return True
    return False


def _element(tag: str, attrs: str, parent: Element) -> Element:
    given = {m[1].lower(): html.unescape((m[2] or "").strip("\"'")) for m in ATTRIBUTE.finditer(attrs)} if attrs.strip() else {}
    name = "main" if given.get("role") == "main" else tag
    label = f"{name}.{given['class']}" if given.get("class") else name
    prose = parent.prose or name in ARTICLES
    skipped = parent.skipped or tag in NOT_CONTENT or (tag == "header" and not parent.prose)
    if given and not skipped and tag not in ("html", "body", "article", "main"):
        skipped = (_names_other(f"{given.get('class', '')} {given.get('id', '')}", parent.prose) or given.get("role", "").lower() in ROLES or "hidden" in given
                   or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "").lower())
    return Element(tag, parent.path + (label,), skipped, prose)


def _close(stack: list[Element], tag: str) -> None:
    """Leaves the innermost open ``tag``; an inline end tag does not leave a block."""
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].tag == tag:
            del stack[k:]
            return
        if tag in INLINE and stack[k].tag not in INLINE:
            return


def _close_before(stack: list[Element], tag: str) -> None:
    """Leaves what a start tag ends without an end tag: open paragraphs, list items, cells."""
    closes = SIBLINGS.get(tag, {"p"})
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].tag in closes:
            del stack[k:]
            if tag != "tr":
                return
        elif stack[k].tag in SCOPES:
            return


def pieces(page: str) -> list[Piece]:
    """The page's text outside skipped elements, in order, with its tag path and block number."""
    stack = [Element("", (), False, False)]
    out: list[Piece] = []
    at, block = 0, 0

    def text_to(end: int) -> None:
        if end > at and not stack[-1].skipped:
            out.append(Piece(html.unescape(page[at:end]), block, stack[-1].path, stack[-1].prose))

    markup = MARKUP.search(page)
    while markup:
        text_to(markup.start())
        at = markup.end()
        tag = (markup["tag"] or markup["tag2"] or "").lower()
        if tag:
            attrs = (markup["attrs"] or markup["attrs2"] or "")
            if tag not in INLINE:
                block += tag != "br"
                if tag == "br" and not stack[-1].skipped:
                    out.append(Piece(" ", block, stack[-1].path, stack[-1].prose))
            if markup["end"] or markup["end2"]:
                _close(stack, tag)
            elif tag in RAW:
                closing = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>?", re.I).search(page, at)
                at = closing.end() if closing else len(page)
            elif tag not in VOID:
                if tag not in INLINE:
                    _close_before(stack, tag)
                element = _element(tag, attrs, stack[-1])
                stack.append(element if len(stack) < MAX_DEPTH else element._replace(path=stack[-1].path))
        markup = MARKUP.search(page, at)
    text_to(len(page))
    return out


def _path_scores(found: list[Piece]) -> dict[tuple[str, ...], float]:
    """Fused ratio of each tag path, times its number of pieces: its part in the page's score."""
    length, marks, count, prose = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for p in found:
        if text := p.text.strip():
            length[p.path] += len(text)
            marks[p.path] += sum(map(text.count, ".,;:!?"))
            count[p.path] += 1
            prose[p.path] = p.prose
    return {k: length[k] * (1 + marks[k] / count[k]) * (10 if prose[k] else 1) for k in length}


def _tags(path: tuple[str, ...]) -> list[str]:
    return [label.partition(".")[0] for label in path]


def _content_paths(found: list[Piece], scores: dict[tuple[str, ...], float], share: float) -> set[tuple[str, ...]]:
    """Paths that are content by themselves: headings, and pieces that are sentences on average.

    On a page that names its article only what lies inside counts, and the
    page's headline if the article has none.
    """
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for p in found:
        if text := p.text.strip():
            length[p.path] += len(text)
            marks[p.path] += sum(map(text.count, ".,;:!?"))
            count[p.path] += 1
    content = {k for k in scores if not HEADINGS.isdisjoint(_tags(k)) or (length[k] >= 40 * count[k] and marks[k] >= count[k])}
    inside = {p.path for p in found if p.prose}
    if sum(v for k, v in scores.items() if k in inside) < share * sum(scores.values()):
        return content
    headline = {k for k in content if "h1" in _tags(k)}
    return content & inside | (headline if headline.isdisjoint(inside) else set())


def _without_menus(scores: dict[tuple[str, ...], float]) -> dict[tuple[str, ...], float]:
    """Leaves out list items that hold links and nothing else."""
    items, other_text = {}, set()
    for path in scores:
        tags = _tags(path)
        last_link = len(tags) - 1 - tags[::-1].index("a") if "a" in tags else -1
        places = [i for i, tag in enumerate(tags) if tag == "li"]
        other_text.update(path[:i + 1] for i in places if i > last_link)
        if places and places[-1] < last_link:
            items[path] = path[:places[-1] + 1]
    return {k: v for k, v in scores.items() if k not in items or items[k] in other_text}


def main_text(page: str | None, share: float = 0.8) -> str:
    """The article of an HTML page as plain text, '' if there is none.

    Character references are decoded, white space inside a block becomes one
    space, and blocks follow each other in page order with one space between.
    """
    if not page:
        return ""
    found = pieces(page)
    all_scores = _path_scores(found)
    scores = _without_menus(all_scores)
    content = _content_paths(found, scores, share)
    root: tuple[str, ...] = ()
    beside: set[tuple[str, ...]] = set()
    while scores and ARTICLES.isdisjoint(_tags(root[-1:])):
        below = defaultdict(float)
        for path, score in scores.items():
            if path[:len(root)] == root and len(path) > len(root):
                below[path[:len(root) + 1]] += score
        total = sum(v for k, v in scores.items() if k[:len(root)] == root)
        best = max(below, key=below.get, default=None)
        tag = best[-1].partition(".")[0] if best else ""
        if not best or below[best] < share * total or tag in TEXT_BLOCKS or tag in INLINE or root in content:
            break
        beside |= {k[:len(best)] for k in content if k[:len(root)] == root and k[:len(best)] != best}
        root = best
    chosen = {p.path for p in found if p.path[:len(root)] == root or any(p.path[:len(b)] == b for b in beside)}
    blocks: dict[int, list[str]] = defaultdict(list)
    for p in found:
        if p.path in chosen and (p.path in scores or p.path not in all_scores):
            blocks[p.block].append(p.text)
    return " ".join(t for b in blocks.values() if (t := " ".join("".join(b).split())))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) per page; NULL and empty pages give an empty text."""
    def make():
        def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [main_text(h) for h in batch.column(2).to_pylist()]
            return pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64()),
            ], names=["id", "url", "text", "n_chars"])
        return extract

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, make, f"id {kind}, url string, text string, n_chars long").withColumnRenamed("id", id_col)
