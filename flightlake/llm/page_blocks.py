"""The text blocks of a web page and where in the page's layout each lies."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

#: Where a block lies: in the marked article, outside it, or in an element that never holds main text.
MAIN, OPEN, FRAME = "main", "open", "frame"

#: Inside an element that looks like a frame but may hold the marked article; its own text counts as FRAME.
_AROUND = "around"

#: An attribute's name and value.  A quote opens a value only right after the equals sign; elsewhere it is a plain character.
_KEY = r"""(=[^\s/>=]*+|[^\s/>=]++)"""
_VALUE = r"""(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s>]*+))?+"""
_ATTRIBUTE = re.compile(_KEY + _VALUE)

#: Where markup can start: a comment, another declaration, or a tag.  A sign that opens neither is text.
_START = re.compile(r"<(?:[!?]|/?[a-zA-Z])")

#: A comment, another declaration, or a tag with its attributes.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|" + _KEY + _VALUE + ")*+)>", re.DOTALL)
_NAME = re.compile(r"[a-z]+")

#: Elements whose content is no markup, and those that have no content.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

#: Elements inside a line of text; all others begin a new block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}

#: Elements, roles and words in class names or ids that mark what is not main text.
FRAME_ELEMENTS = {"aside", "button", "datalist", "dialog", "footer", "form", "head", "menu", "nav", "noscript",
                  "object", "select", "svg", "template"} | RAW
FRAME_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
FRAME_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu", "navbar", "navigation",
               "newsletter", "notice", "popup", "promo", "sidebar", "sponsored", "subscribe"}

#: Words for adverts and readers' comments: an article in such a block is an advert or a comment.
CLOSED_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "disqus", "promo", "sponsored"}

#: First words of names that tell what an element has or lacks, such as has-sidebar, not what it is.
_HAVING = {"has", "no", "with", "without"}

#: End tags that authors leave out: an opening tag closes an open element of these kinds.
_CLOSED_BY = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
              "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def _frame(name: str, attributes: str, in_main: bool) -> str | None:
    """FRAME for an element that never holds main text, _AROUND for one that may hold the marked article, or None."""
    if name in FRAME_ELEMENTS and name != "form" or name == "header" and not in_main:
        return FRAME
    found = _AROUND if name == "form" else None
    if "=" not in attributes and "hidden" not in attributes:
        return found
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "role" and value in FRAME_ROLES - {"form"}:
            return FRAME
        if key == "role" and value == "form":
            found = _AROUND
        if key in ("class", "id") and name not in ("html", "body"):
            for words in map(_NAME.findall, value.split()):
                if words and words[0] not in _HAVING and FRAME_WORDS.intersection(words):
                    if CLOSED_WORDS.intersection(words):
                        return FRAME
                    found = _AROUND
    return found


def _place_in(name: str, attributes: str, place: str, opened: Counter) -> str:
    """Where the content of a new element lies, from the place it stands in and how many elements of each name are open."""
    if place == FRAME:
        return FRAME
    frame = _frame(name, attributes, place == MAIN)
    if name in ("article", "main") and frame != FRAME:
        return MAIN
    if frame == _AROUND:
        outer = opened.total() - opened["html"] - opened["body"]
        if name == "form" and not outer and not _frame("div", attributes, False):
            return OPEN  # it may hold the whole page
        return FRAME if opened["article"] else _AROUND
    return frame or place


def blocks(html: str) -> Iterator[tuple[str, str]]:
    """(place, text) of each block with text, in page order.

    Character references are decoded and each run of white space is one
    space.  Missing end tags, stray ones and a page that ends early do no harm;
    from a tag that is never closed on, all is text.
    """
    stack: list[tuple[str, str]] = []  # open elements with the place of what they hold
    opened = Counter()  # how many of them have each name
    place, waiting, at = OPEN, [], 0

    def finished() -> str:
        text = " ".join(unescape("".join(waiting)).split())
        waiting.clear()
        return text

    while start := _START.search(html, at):
        found = _TAG.match(html, start.start())
        if not found:
            break
        if found.start() > at:
            waiting.append(html[at:found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                waiting.append(" ")
            # Only an inline element that is no main text, and what it may hold of its own kind, is kept track of.
            followed = opened[name] > 0
            if name in EMPTY or not followed and (found[1] or not _frame(name, found[3], place == MAIN)):
                continue
        if text := finished():
            yield FRAME if place == _AROUND else place, text
        if found[1]:
            while opened[name]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == name:
                    break
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif name not in EMPTY:
            if stack and stack[-1][0] in _CLOSED_BY.get(name, ()):
                opened[stack.pop()[0]] -= 1
                place = stack[-1][1] if stack else OPEN
            stack.append((name, _place_in(name, found[3], place, opened)))
            opened[name] += 1
        place = stack[-1][1] if stack else OPEN
    waiting.append(html[at:])
    if text := finished():
        yield FRAME if place == _AROUND else place, text
