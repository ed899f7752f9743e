"""Labelled web pages to train main-text extraction on.

The pages are made up: layouts that sites commonly have, put together at random from a seed. An
attribute on each region says whether it is main text (`yes`), boilerplate (`no`) or a wrapper
around both (`mixed`); elements inside have the label of their region.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

LABEL = "data-main"

#: Opening tags that sites use for the main text.
MAIN = ("article", "main", "div class='article'", "div class='post-content'", "div class='entry-content'", "div id='content'",
        "div class='article-body'", "section class='story'", "div class='text'", "div class='post'", "div itemprop='articleBody'",
        "div role='main'", "div")
#: Wrappers around main text and boilerplate.
WRAPPERS = ("div id='page'", "div class='wrapper'", "div class='container'", "div id='main'", "section", "div class='row'", "div")
#: Boilerplate by the form that its text has: links, short lines, or sentences like those of an article.
LINKS = ("nav", "div class='menu'", "ul class='nav'", "div class='breadcrumbs'", "div class='related'", "div class='share social'",
         "div class='tags'", "div class='pagination'", "header class='site-header'", "div id='header'", "aside", "footer",
         "div class='sidebar'", "div class='toc'")
LINES = ("header", "footer", "div class='footer'", "div class='copyright'", "div class='banner'", "div class='masthead'",
         "div class='meta byline'", "form", "form class='search'", "div class='newsletter signup'", "div class='login'",
         "div class='ad'", "div class='cookie notice'")
SENTENCES = ("aside", "div class='ad'", "div class='ads'", "div class='advert advertisement'", "div class='promo'",
             "div class='sponsored'", "div class='cookie-banner consent'", "div class='notice alert'", "div class='popup modal'",
             "div class='sidebar widget'", "div id='comments'", "section class='comments'", "ol class='comment-list replies'",
             "div class='comment reply'", "div id='disqus_thread'", "div class='newsletter subscribe'", "div class='disclaimer'",
             "div class='related recommended'", "footer", "form", "div class='author-bio'")


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 9))) for _ in range(n)).capitalize()


def _paragraph(rng: random.Random) -> str:
    return " ".join(f"{_words(rng, rng.randint(4, 18))}." for _ in range(rng.randint(1, 6)))


def _element(opening: str, label: str, inner: str) -> str:
    return f"<{opening} {LABEL}='{label}'>{inner}</{opening.split()[0]}>"


def _boilerplate(rng: random.Random) -> str:
    kind = rng.choice((LINKS, LINES, SENTENCES, SENTENCES))
    if kind is LINKS:
        links = "".join(f"<li><a href='#'>{_words(rng, rng.randint(1, 4))}</a></li>" for _ in range(rng.randint(2, 9)))
        inner = f"<ul>{links}</ul>"
    elif kind is LINES:
        inner = "".join(rng.choice(("<p>{}</p>", "<div>{}</div>", "{}<br>")).format(_words(rng, rng.randint(1, 8)))
                        for _ in range(rng.randint(1, 3)))
    else:
        inner = "".join(rng.choice(("<p>{}</p>", "<div class='body'><p>{}</p></div>", "{}")).format(_paragraph(rng))
                        for _ in range(rng.randint(1, 3)))
    return _element(rng.choice(kind), "no", inner)


def _main(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, rng.randint(3, 10))}</h1>" if rng.random() < 0.8 else ""]
    if rng.random() < 0.15:
        parts = [f"<header>{parts[0]}</header>"]
    for _ in range(rng.randint(1, 9)):
        shape = rng.random()
        if shape < 0.7:
            parts.append(f"<p>{_paragraph(rng)}</p>")
        elif shape < 0.76:
            parts.append(f"<h2>{_words(rng, rng.randint(2, 6))}</h2>")
        elif shape < 0.81:
            parts.append("<ul>" + "".join(f"<li>{_words(rng, rng.randint(3, 12))}.</li>" for _ in range(3)) + "</ul>")
        elif shape < 0.85:
            parts.append(f"<blockquote><p>{_paragraph(rng)}</p></blockquote>")
        elif shape < 0.96:
            # Captions, lines of verse and paragraphs cut short.
            parts.append(f"<p>{_words(rng, rng.randint(1, 7))}{rng.choice(('.', ''))}</p>")
        else:
            parts.append(_boilerplate(rng))
    return _element(rng.choice(MAIN), "yes", "".join(parts))


def labelled_pages(n: int = 1500, seed: int = 7) -> Iterator[str]:
    """`n` pages, the same ones for the same seed."""
    rng = random.Random(seed)
    for _ in range(n):
        regions = [_boilerplate(rng) for _ in range(rng.randint(1, 4))]
        regions.append(_main(rng))
        regions += [_boilerplate(rng) for _ in range(rng.randint(1, 4))]
        body = "".join(regions)
        for _ in range(rng.randint(0, 2)):
            body = _element(rng.choice(WRAPPERS), "mixed", body)
        yield f"<html {LABEL}='mixed'><head><title>{_words(rng, 4)}</title></head><body>{body}</body></html>"
