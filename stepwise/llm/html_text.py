"""The main text of web pages, by the distribution of text over line blocks.

Markup is stripped, which leaves one line per block element.  Parts that the
markup itself names as menus, notices, comments and the like count as lines
without text; so do parts with names that articles use as well, such as "search",
if they are mostly links.  Text lengths are summed over windows of lines; where
the sum leaves zero a text surges, where it is zero again it has dived, and the
lines between belong together: a line of links among them stays, one outside is a
menu's.  Where a page marks its article, only lines in it count, links included.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.common import annotated

WINDOW_LINES = 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NOT_TEXT = frozenset("""aside button dialog footer form head header menu nav object select template
    """.split())
#: Words in class, id or role that name a part as something beside the article.
_BESIDE = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies disqus footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice notification paywall popup promo promoted promotion
    replies respond sidebar sponsor sponsored subscribe toolbar widget""".split())
#: Words that may also name a section of the article.
_MAYBE_BESIDE = frozenset("related search share sharing social".split())
#: Words that names of parts add to these.
_PART = frozenset("""area article block body bottom box center container content global inline inner item items left
    links list main middle page panel post reader right row section site slot text thread top unit user wrap
    wrapper""".split())
_ARTICLE = frozenset(["article", "main"])
_HEADINGS_AND_PARAGRAPHS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())


def _beside(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether a part surely stands beside the article, and whether it may.

    A name with other words in it, such as "comments-on-the-law", may come from a
    heading; the ids of headings and paragraphs themselves always do."""
    if tag in _NOT_TEXT:
        return True, False
    if tag in _ARTICLE or tag in ("html", "body") or "=" not in attributes:
        return False, False
    names = [set(re.findall("[a-z]+", name.lower())) for kind, *found in _NAMES.findall(attributes)
             if kind.lower() != "id" or tag not in _HEADINGS_AND_PARAGRAPHS for name in " ".join(found).split()]
    surely = any(words & _BESIDE and words <= _BESIDE | _MAYBE_BESIDE | _PART for words in names)
    return surely, any(words & (_BESIDE | _MAYBE_BESIDE) for words in names)


def _mostly_links(named: dict[int, list[tuple[int, int, int]]]) -> set[int]:
    """Lines of the parts that have more linked than other text.  ``named``:
    place, length and linked length of each part's lines."""
    return {i for part in named.values() for i, _, _ in part if 2 * sum(x[2] for x in part) > sum(x[1] for x in part)}


def page_lines(page: str) -> list[tuple[str, bool, bool, bool]]:
    """The page's lines: text, whether it stands in an article, whether it stands
    beside it, and whether it is only links."""
    lines: list[tuple[str, bool, bool, bool]] = []
    parts: list[str] = []
    #: Tag, whether in an article, whether beside it, and the part that may be beside it.
    open_tags: list[tuple[str, bool, bool, int]] = []
    named: dict[int, list[tuple[int, int, int]]] = {}
    linked = [0, 0]

    def end_line() -> None:
        text = " ".join("".join(parts).split())
        if text:
            _, article, beside, part = open_tags[-1] if open_tags else ("", False, False, 0)
            if part:
                named.setdefault(part, []).append((len(lines), linked[1], linked[0]))
            lines.append((text, article, beside, linked[0] > 0.8 * linked[1]))
        parts.clear()
        linked[:] = [0, 0]

    def add(text: str) -> None:
        if text:
            parts.append(html.unescape(text))
            linked[1] += len(text)
            if any(x[0] == "a" for x in open_tags[-4:]):
                linked[0] += len(text)

    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        block = tag not in _INLINE
        if block:
            end_line()
        if token[2]:
            held = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if held is not None and (block or all(t[0] in _INLINE for t in open_tags[held:])):
                del open_tags[held:]
        elif tag not in _VOID and not token[4].endswith("/"):
            if block:
                while open_tags and open_tags[-1][0] in _INLINE:
                    open_tags.pop()
                if open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] == tag in _CLOSED_BY_NEXT):
                    open_tags.pop()
            _, article, beside, part = open_tags[-1] if open_tags else ("", False, False, 0)
            surely, maybe = _beside(tag, token[4])
            if maybe and not part:
                part = token.end()
            open_tags.append((tag, article or tag in _ARTICLE, beside or surely, part))
    add(page[at:])
    end_line()
    apart = _mostly_links(named)
    return [(text, article, beside or i in apart, links) for i, (text, article, beside, links) in enumerate(lines)]


def stretches(lengths: list[int]) -> list[tuple[int, int]]:
    """Where text surges and dives: ``[first, end)`` of the lines between."""
    found: list[tuple[int, int]] = []
    for i, length in enumerate(lengths):
        if length:
            if found and i - found[-1][1] < WINDOW_LINES:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((i, i + 1))
    return found


def main_text(page: str) -> str:
    """The article's blocks, with an empty line between them."""
    lines = page_lines(page)
    marked = any(article and not beside for _, article, beside, _ in lines)
    kept = [not beside and (article or not marked) for _, article, beside, _ in lines]
    lengths = [len(text) if keep and (marked or not links) else 0 for keep, (text, _, _, links) in zip(kept, lines)]
    return "\n\n".join(lines[i][0] for a, b in stretches(lengths) for i in range(a, b) if kept[i])


def main_texts(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Struct ``row`` with the columns ``keep`` of ``pages``, and
    ``result.text``: the main text of ``html``, empty if there is none or the
    page is null."""

    def work(values: list[str]) -> pa.StructArray:
        return pa.StructArray.from_arrays([pa.array(map(main_text, values), pa.string())], ["text"])

    return annotated(pages, F.coalesce(pages["html"].cast("string"), F.lit("")), work, "text string", keep)
