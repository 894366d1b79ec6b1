"""Text blocks of an HTML page in reading order, each with the elements around it."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

#: Comments, declarations and tags; a quoted attribute may hold '>'.  What the page's end cuts off
#: counts as markup too, so that each sign is looked at once.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)""", re.S)
#: The same where a quote never ends: a tag then ends at the first '>'.
_UNQUOTED = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)", re.S)
_OPENING = re.compile(r"<(?:/?[a-zA-Z]|[!?])")
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_WORD = re.compile(r"[a-z]+")
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template title textarea select option svg iframe object head".split())
#: Elements that can stand in a head; any other, or text, ends a head that was left open.
IN_HEAD = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements open at once; as in browsers, a deeper one takes the place of the last.
DEPTH = 512
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def blocks(html: str) -> list[tuple[str, tuple[str, ...], float]]:
    """``(text, path, share in links)`` of each block that has text.

    The path holds the names of the open elements and the words of their class, id and role, each
    once.  White space becomes single spaces and character references are decoded.  An element that is never
    closed lasts until one around it closes, and a new paragraph closes an open one.  A head ends at
    the first thing that cannot stand in it.
    """
    found: list[tuple[str, tuple[str, ...], float]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    names: Counter[str] = Counter()
    around: Counter[str] = Counter()
    parts: list[str] = []
    linked = hidden = at = 0
    in_link = False
    scan = _MARKUP

    def enter(name: str, words: tuple[str, ...]) -> None:
        nonlocal hidden
        if len(stack) == DEPTH:
            leave()
        stack.append((name, words))
        names[name] += 1
        around.update(words)
        hidden += name in HIDDEN

    def leave() -> str:
        nonlocal hidden
        name, words = stack.pop()
        names[name] -= 1
        hidden -= name in HIDDEN
        for word in words:
            around[word] -= 1
            if not around[word]:
                del around[word]
        return name

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((text, tuple(around), min(linked / len(text), 1.0)))
        parts.clear()
        linked = 0

    while at < len(html):
        opening = _OPENING.search(html, at)
        end = opening.start() if opening else len(html)
        # What begins with '<' here is a broken tag, not text.
        if stack and stack[-1][0] == "head" and (html[at:end].strip() or "<")[0] != "<":
            leave()
        if end > at and not hidden:
            parts.append(html[at:end])
            linked += (end - at) * in_link
        if not opening:
            break
        markup = scan.match(html, end)
        if not markup:
            scan = _UNQUOTED
            markup = scan.match(html, end)
        at = markup.end()
        closing, name, attributes = markup.group(1), (markup.group(2) or "").lower(), markup.group(3)
        if not name:
            continue
        if name == "a":
            in_link = not closing
        if name in INLINE:
            continue
        if name == "br":
            parts.append(" ")
            continue
        flush()
        if closing:
            if names[name]:
                while leave() != name:
                    pass
        elif name not in VOID and not attributes.endswith("/"):
            if name == "body" or (name not in IN_HEAD and stack and stack[-1][0] == "head"):
                while names["head"]:
                    leave()
            if name in ("script", "style", "textarea", "title"):
                close = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
                at = close.end() if close else len(html)
                continue
            if name in ("p", "li", "dt", "dd", "option", "tr", "td", "th") and stack and stack[-1][0] == name:
                leave()
            elif name not in ("p",) and stack and stack[-1][0] == "p":
                leave()  # a block element ends an open paragraph
            named = [word for value in _NAMES.findall(attributes) for word in _NAME_WORD.findall(value.lower())]
            enter(name, (name, *named))
    flush()
    return found
