"""Made-up web pages with known main text, to train the block labeller on.

Each page has an article among the usual other parts of a page. Which parts it has, their
order, elements, class names and wording vary, and some stand inside the article.
"""

from __future__ import annotations

import random

SYLLABLES = "an be co de el fi ga ho in ka lo mi no or pa qui ra se ti un ve wa xi yo zu".split()

#: Elements, class names and typical words of the parts that are no main text.
PARTS = {
    "menu": ("nav ul div", "nav menu navbar navigation breadcrumb breadcrumbs links tabs", "home about contact next"),
    "header": ("header div", "header masthead topbar branding logo site", "welcome login search"),
    "footer": ("footer div", "footer copyright colophon legal bottom", "copyright rights reserved terms privacy"),
    "sidebar": ("aside div section", "sidebar widget related recommended aside popular trending", "related popular more"),
    "notice": ("div section dialog", "notice cookie consent banner alert popup modal gdpr newsletter", "cookies accept subscribe"),
    "advert": ("div aside section iframe", "ad ads advert advertisement sponsored promo promotion sponsor", "sponsored buy now"),
    "form": ("form div", "form search signup login subscribe contact", "email name submit send"),
    "comments": ("section div ol", "comments comment replies discussion respond disqus responses", "reply says ago comment"),
}
ARTICLES = ("article", "main", "div", "section", "article", "body")
ARTICLE_NAMES = "content article post entry main body text story page".split()


def _text(random: random.Random, words: int, typical: str = "") -> str:
    own = ["".join(random.choices(SYLLABLES, k=random.randint(1, 4))) for _ in range(words)]
    for word in typical.split():
        if random.random() < 0.2:
            own[random.randrange(len(own))] = word
    return " ".join(own).capitalize() + random.choice([".", ".", ".", "", "!"])


def _attributes(random: random.Random, names: list[str]) -> tuple[str, ...]:
    return tuple(f".{name}" for name in random.sample(names, random.choice([1, 1, 2])))


def _other(random: random.Random, part: str, around: tuple[str, ...]) -> list[tuple]:
    tags, names, typical = PARTS[part]
    tag = random.choice(tags.split())
    if random.random() < 0.2:
        around, tag = (*around, "table", "tr"), "td"
    telling = tag in ("nav", "header", "footer", "aside", "form") and random.random() < 0.6
    path = (*around, tag, *(() if telling else _attributes(random, names.split())))
    inner = {"menu": [("ul", "li"), ("li",), ()], "comments": [("div", "p"), ("li", "p"), ("p",), ()]}
    rows = []
    for _ in range(random.choice([1, 1, 2, 4, 6]) if part != "menu" else random.randint(2, 9)):
        words = random.randint(1, 3) if part == "menu" else random.randint(2, 40)
        linked = 1.0 if part == "menu" else random.choice([0.0, 0.0, 0.5])
        rows.append((_text(random, words, typical), (*path, *random.choice(inner.get(part, [(), (), ("p",), ("div",), ("ul", "li")]))), linked, 0))
    return rows


def training_page(random: random.Random) -> list[tuple[str, tuple[str, ...], float, int]]:
    """Blocks of one page: text, path, share of linked characters, and 1 for main text."""
    body = ("html", "body", *random.choice([(), (), ("div",), ("div", ".wrapper"), ("div", ".container"), ("table", "tr", "td")]))
    tag = random.choice(ARTICLES)
    inside = body if tag == "body" else (*body, tag)
    if tag in ("div", "section") or random.random() < 0.2:
        inside = (*inside, *_attributes(random, ARTICLE_NAMES)) if tag != "body" else inside
    rows = [(_text(random, random.randint(2, 12)), ("html", "head", "title"), 0.0, 0)]
    before = random.sample(["menu", "header", "notice", "advert", "sidebar", "form"], random.randint(0, 4))
    after = random.sample(["footer", "comments", "sidebar", "advert", "notice", "form", "menu"], random.randint(0, 4))
    for part in before:
        rows += _other(random, part, body)
    for _ in range(random.choice([1, 2, 4, 8, 16])):
        if random.random() < 0.06:
            rows += _other(random, random.choice(["advert", "notice", "form", "sidebar", "comments"]), inside)
        kind = random.choice([("p",)] * 8 + [("h1",), ("h2",), ("ul", "li"), ("blockquote",), ("pre",), ("table", "tr", "td"), (), ("div",)])
        length = random.randint(1, 12) if kind[0:1] in (("h1",), ("h2",)) else random.randint(1, 120)
        rows.append((_text(random, length), (*inside, *kind), random.choice([0.0] * 5 + [0.2, 1.0]), 1))
    for part in after:
        rows += _other(random, part, body)
    return rows
