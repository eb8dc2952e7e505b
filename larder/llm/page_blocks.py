"""Web pages as sequences of text blocks with their tag paths, tolerant of unclosed and truncated markup."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements that never hold text of the page, with their closing tags.  Without one, or when the tag ends in ``/>``, they enclose
#: nothing; only scripts, styles and comments then run to the end of the page.
HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in
          "template noscript svg title iframe object canvas audio video annotation annotation-xml".split()}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br img input "
                   "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
                   "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends these open elements, up to the nearest list, table or other container.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order: tag path with class, id and role words, whole text, and its characters in links.

    Character references are decoded and white space runs are one space; blocks without text are left out.
    """
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = [("", ())]
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = "".join(parts)
        text = " ".join((unescape(text) if "&" in text else text).split())
        if text:
            out.append(Block(stack[-1][1], text, linked))
        parts.clear()
        linked = 0

    tokens, unclosed = TOKEN.finditer(html), set()
    while token := next(tokens, None):
        if token.start() > at:
            parts.append(html[at:token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        name = (token[3] or token[6] or "").lower()
        if not name:
            continue
        closes = token[2] or token[5]
        if name in HIDDEN:
            if not closes and not token[0].endswith("/>") and name not in unclosed:
                if end := HIDDEN[name].search(html, at):
                    at = end.end()
                    tokens = TOKEN.finditer(html, at)
                else:
                    unclosed.add(name)
            continue
        if name in INLINE:
            in_link = not closes if name == "a" else in_link
            if name == "br":
                parts.append(" ")
            continue
        flush()
        if closes:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
            continue
        while stack[-1][0] in ENDS.get(name, {"p"}):
            stack.pop()
        if name not in VOID:
            words = re.findall("[a-z]+", " ".join(NAMES.findall(token[4] or token[7] or "")).lower())
            stack.append((name, (*stack[-1][1], f"<{name}>", *words)))
    parts.append(html[at:])
    flush()
    return out
