"""Main text of web pages, by structure and by differencing against the nearest page of the host.

Pages are sorted by host and path, so a page's neighbours are those whose URLs are most
like its own.  Lines that a page without a marked article shares with the nearest page that is no copy of it, in the same order, are
furniture of the site and go.  A marked article keeps all its lines, for copies of an
article are no furniture.
"""

from __future__ import annotations

import html
import os
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.common import WHITE, read_table

#: A tag that is never closed ends before the next one, so that a page full of them is read once.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>""", re.S)
_SPACE = re.compile(f"[{WHITE}]+")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is not text, and elements that never hold the article's text.
_RAW = frozenset("script style noscript template textarea title iframe svg math".split())
_FURNITURE = frozenset("nav header footer aside form button select dialog menu head".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
                    "sup time tt u var wbr".split())
#: Words in an element's class, id or role that mark furniture, reader comments and adverts.
_MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                   "disclaimer footer gdpr header menu nav navbar navigation newsletter notice notices pagination popup "
                   "promo promotion related replies responses share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside such a word in one name.  Any other word gives the name another meaning, as in "no-sidebar" or "share-price".
_BESIDE = frozenset("a area articles bar block body bottom box btn button buttons col column container content div form global group holder icons inner item "
                    "items left links list main navigation of outer page panel policy post posts primary right secondary section site slot stories "
                    "the thread top unit us wrap wrapper".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Parts of a page that no mere input form has.
_STRUCTURE = frozenset("article main header footer nav h1".split())


#: Elements whose end tag may be left out, by the start tags that end them; any block ends a paragraph.
_CELLS = frozenset(("td", "th"))
_ROWS = _CELLS | {"tr", "caption", "colgroup"}
_PARTS = _ROWS | {"tbody", "thead", "tfoot"}
_ENDED_BY = {"li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "option": frozenset(("option",)),
             "optgroup": frozenset(("option", "optgroup")), "td": _CELLS, "th": _CELLS, "tr": _ROWS, "tbody": _PARTS, "thead": _PARTS, "tfoot": _PARTS}
_OPTIONAL = frozenset(("p", "head", "body", "html")).union(*_ENDED_BY.values())
_LISTS = frozenset("ul ol menu dl".split())
#: Elements out of which no tag inside ends anything, but for the parts of a table.
_CLOSED = frozenset("table td th caption button object".split())


def _is_furniture(name: str, attributes: str) -> bool:
    """Whether an element's kind or one of its names marks furniture; a name counts as a whole, and headings have none."""
    if name in _FURNITURE:
        return True
    if name in _HEADINGS or name in ("html", "body", "main"):
        return False
    for kind, value in _NAMES.findall(attributes):
        for one in [value] if kind.lower() == "aria-label" else value.split():
            words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", one).lower()))
            if words & _MARKS and words <= _MARKS | _BESIDE:
                return True
    return False


def _wrappers(tags: list[tuple[int, int, str, str, str]], ends: dict[int, tuple[int, int]]) -> list[int]:
    """Marked elements that hold what the page is about: its article, or, for a form, whole parts of the page.

    The article is the longest element of that kind, or the main element, that has no mark itself.
    """
    begun: list[int] = []
    longest = (-1, -1)
    for i, (start, _, closing, name, _) in enumerate(tags):
        if name in ("article", "main"):
            if not closing:
                begun.append(i)
            elif begun:
                first = begun.pop()
                if first not in ends:
                    longest = max(longest, (start - tags[first][0], first))
    structure = [i for i, (_, _, closing, name, _) in enumerate(tags) if name in _STRUCTURE and not closing]
    held = []
    for i, (after, _) in ends.items():
        if i < longest[1] < after or tags[i][3] == "form" and bisect_left(structure, i) < bisect_left(structure, after):
            held.append(i)
    return held


def _tags(page: str) -> list[tuple[int, int, str, str, str]]:
    """Tags of a page: start, end, "/" for an end tag, name and attributes.  Comments and elements without text have no name."""
    tags, at = [], 0
    while tag := _TAG.search(page, at):
        at, closing, name = tag.end(), tag[1] or "", (tag[2] or "").lower()
        if name in _RAW and not closing:
            end = re.compile(f"</{name}[^<>]*>", re.I).search(page, at)
            at, name = end.end() if end else len(page), ""
        tags.append((tag.start(), at, closing, name, tag[3] or ""))
    return tags


def _furniture_ends(tags: list[tuple[int, int, str, str, str]], length: int) -> dict[int, tuple[int, int]]:
    """For the start tag of each piece of furniture, the tag and the place in the page from which the page goes on.

    An element ends with its own end tag, with an element around it, or, where the end tag may be left out, with the next
    sibling or block.  Where an end tag is missing that may not be, the furniture goes as far as the next block, so that the text after it is kept.
    """
    ends: dict[int, tuple[int, int]] = {}
    stack: list[tuple[str, int]] = []
    count: Counter = Counter()
    waiting: list[int] = []
    next_block: dict[int, int] = {}

    def close(depth: int, at: int, own: bool) -> None:
        """End all open elements from ``depth`` on at tag ``at``, the outermost by its own end tag if ``own``."""
        while len(stack) > depth:
            name, start = stack.pop()
            count[name] -= 1
            if start >= 0:
                if own and len(stack) == depth:
                    ends[start] = at + 1, tags[at][1]
                else:
                    last = at if name in _OPTIONAL else min(at, next_block.get(start, at))
                    ends[start] = last, tags[last][0] if last < len(tags) else length

    def nearest(names: frozenset, stops: frozenset) -> int:
        """Depth of the innermost open element of ``names``, -1 if there is none inside the innermost of ``stops``."""
        if any(count[n] for n in names):
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] in names:
                    return depth
                if stack[depth][0] in stops:
                    break
        return -1

    for i, (_, _, closing, name, attributes) in enumerate(tags):
        if not name:
            continue
        inline = name in _INLINE
        if closing:
            if count[name]:
                depth = len(stack) - 1
                while depth >= 0 and stack[depth][0] != name:
                    around = stack[depth][0]
                    if (around not in _INLINE if inline else around == "table" if name in _PARTS else
                            name not in ("table", "body", "html") and around in _CLOSED or name == "li" and around in _LISTS):
                        depth = -1
                    depth -= 1
                if depth >= 0:
                    close(depth, i, True)
            continue
        if not inline:
            for start in waiting:
                next_block[start] = i
            waiting.clear()
            if count["head"] and name not in _VOID and name != "head":
                close(nearest(frozenset(("head",)), frozenset()), i, False)
            if name in _ENDED_BY:
                depth = nearest(_ENDED_BY[name], frozenset(("table",)) if name in _PARTS else _LISTS | _CLOSED)
                # The outermost part that ends: a new row ends the cell and the row before it.
                while name in _PARTS and depth > 0 and stack[depth - 1][0] in _ENDED_BY[name]:
                    depth -= 1
                if depth >= 0:
                    close(depth, i, False)
            if name not in _PARTS and (depth := nearest(frozenset(("p",)), _CLOSED)) >= 0:
                close(depth, i, False)
        if name not in _VOID and not attributes.endswith("/"):
            marked = _is_furniture(name, attributes)
            stack.append((name, i if marked else -1))
            count[name] += 1
            if marked:
                waiting.append(i)
    close(0, len(tags), False)
    for start in _wrappers(tags, ends):
        del ends[start]
    return ends


def page_lines(page: str | None) -> tuple[list[str], list[str]]:
    """The lines of a page's marked article, and those outside it; a line is the text of one block, white space made single."""
    article: list[str] = []
    outside: list[str] = []
    held: list[str] = []
    page = page or ""
    tags = _tags(page)
    ends = _furniture_ends(tags, len(page))
    at = i = inside = 0

    def close_line() -> None:
        line = _SPACE.sub(" ", html.unescape("".join(held))).strip(" ")
        held.clear()
        if line:
            (article if inside else outside).append(line)

    while i < len(tags):
        start, end, closing, name, _ = tags[i]
        held.append(page[at:start])
        if i in ends:
            close_line()
            i, at = ends[i]
            continue
        at, i = end, i + 1
        if name == "br":
            held.append(" ")
        elif name and name not in _INLINE:
            close_line()
            if name in ("article", "main"):
                inside = max(0, inside - 1) if closing else inside + 1
    held.append(page[at:])
    close_line()
    return article, outside


def unshared(lines: list[str], others: list[str]) -> list[str]:
    """``lines`` without a longest common subsequence with ``others``.  What both begin and end with belongs to it."""
    same = len(os.path.commonprefix([lines, others]))
    lines, others = lines[same:], others[same:]
    if same := len(os.path.commonprefix([lines[::-1], others[::-1]])):
        lines, others = lines[:-same], others[:-same]
    places = defaultdict(list)
    for i, line in enumerate(others):
        places[line].append(i)
    ends: list[int] = []
    tails: list[tuple] = []
    for n, line in enumerate(lines):
        for place in reversed(places.get(line, ())):
            k = bisect_left(ends, place)
            link = (n, tails[k - 1] if k else None)
            if k == len(ends):
                ends.append(place)
                tails.append(link)
            else:
                ends[k], tails[k] = place, link
    gone, link = set(), tails[-1] if tails else None
    while link:
        gone.add(link[0])
        link = link[1]
    return [line for n, line in enumerate(lines) if n not in gone]


def _within(lines: list[str], others: list[str]) -> bool:
    """Whether all ``lines`` stand in ``others``, in the same order."""
    rest = iter(others)
    return all(line in rest for line in lines)


class _Copies:
    """Pages that follow each other and are copies: one of each two, the fullest and any other, has no line of its own."""

    def __init__(self, row: tuple, article: list[str], outside: list[str]) -> None:
        self.host, self.marked, self.fullest = row.host, bool(article), outside
        self.pages = [(row, article, outside)]

    def takes(self, row: tuple, article: list[str], outside: list[str]) -> bool:
        """Add the page if it is a copy.  One with a marked article is not differenced, and what it has outside is furniture."""
        if self.marked or article or not row.host or row.host != self.host:
            return False
        if outside == self.fullest:
            outside = self.fullest
        elif _within(self.fullest, outside):
            self.fullest = outside
        elif not _within(outside, self.fullest):
            return False
        self.pages.append((row, article, outside))
        return True

    def texts(self, before: _Copies | None, after: _Copies | None) -> Iterator[tuple]:
        """The pages with their texts, each seen beside the nearer of the groups before and after."""
        near = [(g.pages[end][0].path, g.fullest) for g, end in ((before, -1), (after, 0)) if g and self.host and g.host == self.host]
        for row, article, outside in self.pages:
            if not article and near:
                article = unshared(outside, max(near, key=lambda p: len(os.path.commonprefix([p[0], row.path])))[1])
            text = "\n".join(article or ([] if near else outside))
            yield row.page_id, row.url, text, len(text)


def _extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Main texts of pages that arrive in order of host and path, each seen beside the nearest pages that are no copies of it."""
    def groups() -> Iterator[_Copies | None]:
        group = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                page = row._replace(html=None), *page_lines(row.html)
                if group is None or not group.takes(*page):
                    if group:
                        yield group
                    group = _Copies(*page)
        if group:
            yield group
        yield None

    before, group, rows = None, None, []
    for after in groups():
        for row in group.texts(before, after) if group else ():
            rows.append(row)
            if len(rows) >= 1000:
                yield pd.DataFrame(rows, columns=["page_id", "url", "text", "n_chars"])
                rows = []
        before, group = group, after
    yield pd.DataFrame(rows, columns=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, text and n_chars, its code points.

    Blocks are joined by line breaks.  A null or empty page, and one with nothing of its own, has an empty text.  A page without URL,
    or with nothing but copies of it on its host, is not differenced and keeps all its lines.  The pages of a range partition are
    compared with each other, so a page at its edge may have only one neighbour, and copies that fill one have none.  Rows that repeat are each returned; other columns are ignored.
    """
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://|[?#].*$", "")
    placed = pages.select("page_id", "url", "html", F.lower(F.substring_index(address, "/", 1)).alias("host"), address.alias("path"))
    order = ["host", "path", "page_id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _extracted, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(read_table(spark, data_dir, "pages"))
