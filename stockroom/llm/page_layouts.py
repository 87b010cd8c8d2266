"""Invented web pages with a marked article, to learn text extraction from.

A page is put together from parts as sites name and order them. The element that holds the article has
the role ``MAIN``; parts inside it that aren't article text have the role ``OTHER``.
"""

from __future__ import annotations

import random

MAIN, OTHER = "articlepart", "otherpart"

_ARTICLES = [
    "article", "main", "section class=article", "div class=content", "div class='post entry'", "div id=content",
    "div class=story", "div class=article-body", "div class='main text'", "div", "div role=main", "section", "td",
]
#: Elements of each kind of part that is not the article.
_OTHERS = {
    "links": ["nav", "ul class=menu", "div class=navigation", "div id=menu", "nav class=breadcrumbs", "div class=tags",
              "div class=social-share", "div class=pagination", "div", "ul"],
    "teasers": ["aside", "div class=sidebar", "div id=sidebar", "div class=related", "section class=recommended",
                "div class=widget", "aside class=promo", "section class=newsletter"],
    "sentence": ["div class=ad", "div class=advert", "div class=cookie-notice", "div id=banner", "div class=sponsored",
                 "div class=notice", "div class=alert", "p class=disclaimer", "header", "div class=header",
                 "div id=header", "div class=promo"],
    "form": ["form", "form class=search", "div class=login", "form id=subscribe", "fieldset"],
    "comments": ["div id=comments", "section class=comments", "div class=comment-list", "ol class=commentlist",
                 "section class=reader-comments", "div class=discussion", "div class=replies"],
    "end": ["footer", "div class=footer", "div id=footer", "footer class=site-footer", "div class=copyright"],
}


def _words(rng: random.Random, low: int, high: int) -> str:
    count = int(low * (high / low) ** rng.random())
    words = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 9))) for _ in range(count)]
    return " ".join(w + rng.choice(["", "", "", "", "", ",", "."]) for w in words).capitalize() + rng.choice(["", ".", "."])


def _element(opening: str, inside: str, mark: str = "") -> str:
    return f"<{opening}{mark}>{inside}</{opening.split()[0]}>"


def _other(rng: random.Random, kind: str, mark: str = "") -> str:
    links = lambda: "".join(
        f"<li><a href='/{i}'>{_words(rng, 1, 4)}</a></li>" for i in range(rng.randint(1, 12)))
    inside = {
        "links": lambda: f"<ul>{links()}</ul>" if rng.random() < 0.7 else " ".join(
            f"<a href=x>{_words(rng, 1, 3)}</a>" for _ in range(rng.randint(2, 9))),
        "teasers": lambda: f"<h3>{_words(rng, 1, 5)}</h3>" + rng.choice([f"<ul>{links()}</ul>", "".join(
            f"<p><a href=x>{_words(rng, 2, 8)}</a> {_words(rng, 3, 30)}</p>" for _ in range(rng.randint(1, 4)))]),
        "sentence": lambda: rng.choice(["{}", "<p>{}</p>", "<span>{}</span>"]).format(_words(rng, 2, 30)),
        "form": lambda: f"<label>{_words(rng, 1, 4)}</label><input name=q><button>{_words(rng, 1, 2)}</button>",
        "comments": lambda: "".join(f"<div class=comment><b>{_words(rng, 1, 2)}</b><p>{_words(rng, 2, 80)}</p></div>"
                                    for _ in range(rng.randint(1, 8))),
        "end": lambda: f"&copy; {_words(rng, 2, 25)}" + rng.choice(["", f"<ul>{links()}</ul>"]),
    }[kind]()
    return _element(rng.choice(_OTHERS[kind]), inside, mark)


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(int(30 ** rng.random())):
        body = _words(rng, *rng.choice([(1, 10), (5, 60), (20, 200), (40, 200)]))
        parts.append(rng.choices([
            f"<p>{body}</p>", f"<p>{body}", f"<p><b>{body}</b></p>", f"<h2>{_words(rng, 1, 8)}</h2><p>{body}</p>",
            f"<ul><li>{_words(rng, 1, 20)}</li><li>{body}</li></ul>", f"<blockquote>{body}</blockquote>",
            f"<p>{body} <a href=x>{_words(rng, 1, 4)}</a> {_words(rng, 1, 20)}</p>", f"<div>{body}</div>",
            f"<table><tr><td>{_words(rng, 1, 4)}</td><td>{_words(rng, 1, 6)}</td></tr></table>",
        ], [10, 3, 2, 2, 1, 1, 2, 2, 0.5])[0])
        if rng.random() < 0.06:
            parts.append(_other(rng, rng.choice(["sentence", "links", "teasers", "form"]), f" role={OTHER}"))
    if rng.random() < 0.1:
        parts.append(_other(rng, "comments", f" role={OTHER}"))
    return _element(rng.choice(_ARTICLES), "".join(parts), f" role={MAIN}")


def page(rng: random.Random) -> str:
    """One invented page."""
    often = rng.choice([0, 0.3, 0.5, 0.6])
    before = [_other(rng, k) for k in ("sentence", "links", "sentence", "form", "teasers") if rng.random() < often]
    often = rng.choice([0, 0.3, 0.5, 0.6])
    after = [_other(rng, k) for k in ("teasers", "comments", "links", "sentence", "end") if rng.random() < often]
    if rng.random() < 0.3:
        before = [_element(rng.choice(["header", "div class=header", "div class=top"]), "".join(before))]
    body = "".join([*before, _article(rng), *after])
    for _ in range(rng.choice([0, 0, 1, 2])):
        body = _element(rng.choice(["div", "div class=wrapper", "div id=page", "div class=container"]), body)
    return f"<html><head><title>{_words(rng, 2, 9)}</title></head><body>{body}</body></html>"
