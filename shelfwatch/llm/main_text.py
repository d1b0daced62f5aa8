"""Main text of web pages.

Pages of one host repeat their frame.  All lines of each page are compared with those
of the nearest different pages before and after it, in the order of URL paths within its
host: they are aligned by a longest common subsequence, and shared lines go.

What the page itself marks settles the rest.  Menus, adverts, comments and the like often
differ from page to page, so those left go by their elements and class names.  Text inside
an article or main element stays, since different articles may quote the same line.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.neighbours import OrderedBlocks

#: Elements whose content isn't text of the page.
RAW = frozenset("script style noscript template iframe object svg math textarea select button canvas audio video".split())
#: Elements that frame the text, and those that hold it.
FRAME = frozenset("head nav header footer aside form menu dialog".split())
MAIN = frozenset("article main".split())
CONTAINERS = FRAME | MAIN | frozenset("body div section ul ol dl table tr td figure details blockquote".split())
#: Elements inside a line.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Words in a class or id that mark such parts.
FRAME_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header menu nav navbar
navigation newsletter notice notices popup promo related reply replies share sharing sidebar social sponsor sponsored subscribe widget""".split())
#: Two pages that share more of their text than this are copies, and their shared lines stay.
COPY_SHARE = 0.8

_tag = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']++|"[^"]*"|'[^']*')*+[^<>]*+)>|<[!?][^<>]*>|<[/a-zA-Z!?][^<>]*\Z""", re.S)
_names = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_hidden = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)


def _is_frame(name: str, attributes: str, in_main: bool) -> bool:
    """Whether an element frames the text.

    Inside an article only whole class names count: ``market-share`` is text there, while
    ``share-buttons`` around the article is not.
    """
    if name in FRAME and not (in_main and name == "header"):
        return True
    if not attributes:
        return False
    names = " ".join(m[1] or m[2] or m[3] or "" for m in _names.finditer(attributes)).lower()
    words = set(names.split() if in_main else re.split(r"[^a-z]+", names))
    return bool(words & FRAME_NAMES) and name != "body" or bool(_hidden.search(attributes))


def page_lines(html: str) -> tuple[list[str], str]:
    """All lines of the page, and a letter for each: ``f`` in a marked frame, ``m`` in an article or main element, else ``o``."""
    lines: list[str] = []
    marks: list[str] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # element, in a frame, in a main element
    framed = main = False

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(text)
            marks.append("f" if framed else "m" if main else "o")

    at = 0
    while match := _tag.search(html, at):
        parts.append(html[at:match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name or name in INLINE and not framed and not _is_frame(name, match[3], main):
            continue
        end_line()
        if name in RAW and not match[1]:
            close = re.compile(rf"</{name}\b[^<>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif match[1]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if depth is not None:
                del stack[depth:]
        else:
            if name == "body":
                stack.clear()
            frame = _is_frame(name, match[3], main)
            if (name in CONTAINERS or frame) and not match[3].endswith("/"):
                outer = stack[-1] if stack else ("", False, False)
                stack.append((name, outer[1] or frame, outer[2] or name in MAIN))
        framed, main = stack[-1][1:] if stack else (False, False)
    parts.append(html[at:])
    end_line()
    return lines, "".join(marks)


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Places of lines in a longest common subsequence with the other page's lines.

    The nth time a line occurs on one page meets the nth time on the other.
    """
    places: dict[tuple[str, int], int] = {}
    seen: dict[str, int] = defaultdict(int)
    for k, line in enumerate(others):
        places[line, seen[line]] = k
        seen[line] += 1
    seen.clear()
    ends: list[int] = []  # the least last place on the other page of a common subsequence of each length
    tails: list[int] = []
    before: dict[int, int] = {}
    for k, line in enumerate(lines):
        place = places.get((line, seen[line]))
        seen[line] += 1
        if place is not None:
            n = bisect_left(ends, place)
            ends[n:n + 1], tails[n:n + 1] = [place], [k]
            before[k] = tails[n - 1] if n else -1
    found, k = set(), tails[-1] if tails else -1
    while k >= 0:
        found.add(k)
        k = before[k]
    return found


def without_frame(lines: list[str], marks: str, neighbours: list[list[str]]) -> list[str]:
    """The page's text: lines that it doesn't share with its neighbours, copies of it aside, and that no frame holds.

    Lines in an article stay even if shared.  Without a neighbour to compare with, a page that marks an article
    has no text outside it.
    """
    size, gone, compared = sum(len(line) for line, mark in zip(lines, marks) if mark != "f"), set(), False
    for others in neighbours:
        shared = shared_lines(lines, others)
        if sum(len(lines[k]) for k in shared if marks[k] != "f") <= COPY_SHARE * size:
            gone |= shared
            compared = True
    kept = "mo" if compared or "m" not in marks else "m"
    return [line for k, (line, mark) in enumerate(zip(lines, marks)) if mark in kept and (mark == "m" or k not in gone)]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed = [page_lines(h or "") for h in batch.column("html").to_pylist()]
        columns = [batch.column(c) for c in ("page_id", "url", "place", "host")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([lines for lines, _ in parsed], pa.list_(pa.string())), pa.array([marks for _, marks in parsed], pa.string())],
            names=["page_id", "url", "place", "host", "lines", "marks"])


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [" ".join(without_frame(lines, marks, [x for x in (a, b) if x])) for lines, marks, a, b in
                 zip(*(batch.column(c).to_pylist() for c in ("lines", "marks", "lines_before", "lines_after")))]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of each page.

    ``pages`` has page_id, url and html.  The result has page_id, url and text: the
    lines kept, joined by single spaces, with character references decoded.  A null or
    empty page, and one that is all frame, has an empty text.  Pages with a null url
    are neighbours of each other.  Repeated rows get equal texts, as copies keep what
    they share.  Pages are compared inside one block of the order and its edges, so a
    page in a block full of its copies may find none to compare with.
    """
    address = F.lower(F.coalesce("url", F.lit("")))
    host = F.regexp_extract(address, r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1)
    path = F.regexp_extract(address, r"^(?:[a-z][a-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)
    placed = pages.select("page_id", "url", "html", host.alias("host"), F.concat_ws("\0", host, path, F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("place"))
    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = placed.mapInArrow(_parse, f"page_id {kind}, url string, place string, host string, lines array<string>, marks string")
    blocks = OrderedBlocks(parsed, "place", keys=placed.select("place"))
    rows = blocks.rows
    # The last row of each stretch of equal pages is what the page after the stretch is compared with.
    for name, window in (("before", blocks.window), ("after", blocks.reversed_window)):
        page = F.struct("host", "lines")
        ends = F.when(F.lead(page).over(window) != page, page)
        rows = rows.withColumn("_end", ends).withColumn("_near", F.last("_end", ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))) \
            .withColumn(f"lines_{name}", F.when(F.col("_near.host") == F.col("host"), F.col("_near.lines"))).drop("_end", "_near")
    return rows.where("_own").select("page_id", "url", "lines", "marks", "lines_before", "lines_after").mapInArrow(_difference, f"page_id {kind}, url string, text string")
