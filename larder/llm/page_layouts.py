"""Made-up page layouts around given texts, with the article's blocks known, to train the block labeller on."""

from __future__ import annotations

import random

from larder.llm.page_blocks import Block, page_blocks

MARK = "\x01"
ARTICLE = ['article', 'article', 'main', 'div class="content"', 'div class="post-content"', 'div class="entry"', 'div id="main"',
           'section class="story"', 'div class="article-body"', 'div class="text"', 'div']
#: Kinds of page furniture: the elements that may hold it, and how its insides look.
FURNITURE = {
    "menu": (['nav', 'nav', 'div class="menu"', 'div id="navigation"', 'ul class="navbar"', 'div class="breadcrumbs"', 'header'], "links"),
    "header": (['header', 'div id="header"', 'div class="site-header"', 'div class="masthead"', 'div class="topbar"'], "short"),
    "sidebar": (['aside', 'div class="sidebar"', 'div id="right-column"', 'div class="widget"', 'section class="sidebar"'], "any"),
    "notice": (['div class="cookie-notice"', 'div class="banner"', 'div class="consent"', 'div role="alert"', 'div class="notice"', 'div class="popup modal"'], "short"),
    "advert": (['div class="ad"', 'div class="ad"', 'div class="advert"', 'div class="sponsored"', 'div class="promo"', 'div id="ads"'], "any"),
    "form": (['form', 'form class="search"', 'div class="newsletter subscribe"', 'div class="login"'], "fields"),
    "comments": (['section class="comments"', 'div id="comments"', 'div class="comment-list"', 'ol class="comments"'], "any"),
    "footer": (['footer', 'footer', 'div id="footer"', 'div class="site-footer"', 'div class="copyright"'], "short"),
    "related": (['div class="related"', 'div class="share social"', 'div class="recommended"', 'ul class="pagination"', 'div class="tags"'], "links"),
}


def wrap(rng: random.Random, element: str, inside: str) -> str:
    return f"<{element}>{inside}</{element.split()[0]}>" if rng.random() < 0.97 else f"<{element}>{inside}"


def furniture(rng: random.Random, kind: str, texts: list[str]) -> str:
    elements, form = FURNITURE[kind]
    some = lambda: rng.choice(texts)
    words = lambda n: " ".join(some().split()[:n])
    if form == "links":
        inside = "".join(f'<li><a href="/x">{words(rng.randint(1, 4))}</a></li>' for _ in range(rng.randint(2, 8)))
        inside = f"<ul>{inside}</ul>"
    elif form == "fields":
        inside = f"<p>{words(6)}</p><label>{words(2)}</label><input name=q><button>{words(1)}</button>"
    elif form == "short":
        inside = words(rng.randint(2, 20)) if rng.random() < 0.6 else f"<p>{words(rng.randint(2, 20))}</p>"
    elif kind == "comments":
        inside = "".join(f'<div class="comment"><b>{words(2)}</b><p>{some()}</p></div>' for _ in range(rng.randint(1, 4)))
    else:
        inside = some() if rng.random() < 0.4 else f"<h3>{words(3)}</h3>" + "".join(f"<p>{some()}</p>" for _ in range(rng.randint(1, 3)))
    return wrap(rng, rng.choice(elements), inside)


def made_up_page(rng: random.Random, texts: list[str]) -> tuple[list[Block], list[bool]]:
    """Blocks of one page, and which of them belong to its article."""
    body = []
    for k in range(rng.randint(1, 14)):
        text = MARK + rng.choice(texts)
        kind = rng.random()
        body.append(f"<p>{text}</p>" if kind < 0.7 else f"<p><b>{text}<br>" if kind < 0.76 else f"<h2>{text[:60]}</h2>" if kind < 0.82
                    else f"<ul><li>{text}</li><li>{MARK}{rng.choice(texts)[:80]}</li></ul>" if kind < 0.88 else f"<blockquote>{text}</blockquote>"
                    if kind < 0.92 else f"<pre>{text}</pre>" if kind < 0.95 else f"<table><tr><td>{text}</td></tr></table>")
        if rng.random() < 0.05:
            body.append(furniture(rng, rng.choice(["advert", "related", "notice", "form"]), texts))
    heading = f"<h1>{MARK}{rng.choice(texts)[:70]}</h1>" if rng.random() < 0.9 else ""
    inner = (f"<header>{heading}</header>" if rng.random() < 0.1 else heading) + "".join(body)
    page = wrap(rng, rng.choice(ARTICLE), inner)
    before = [furniture(rng, k, texts) for k, p in (("notice", 0.2), ("header", 0.4), ("menu", 0.8), ("advert", 0.5), ("sidebar", 0.2)) if rng.random() < p]
    after = [furniture(rng, k, texts) for k, p in (("related", 0.3), ("comments", 0.35), ("sidebar", 0.3), ("form", 0.2), ("advert", 0.2), ("footer", 0.85), ("notice", 0.1)) if rng.random() < p]
    blocks = page_blocks("<html><body>" + "".join(before) + page + "".join(after))
    return [b._replace(text=b.text.replace(MARK, "")) for b in blocks], [MARK in b.text for b in blocks]
