"""Labelled web pages to learn from. They are made up for this purpose.

The main text of each page stands in elements with the attribute ``LABEL``.
"""

from __future__ import annotations

from itertools import cycle, islice

LABEL = "data-main-text"

_TEXT = "Rain fell on the harbour all morning and the boats stayed in. By noon the market had sold what there was."
_SHORT = "The harbour in winter"

#: Elements around the main text, from the outside in.
_MAIN = (
    ("article",), ("main", "article"), ("main",), ('div class="content"',), ('div id="main-content"', "article"),
    ('div class="post-body"',), ('section class="entry-content"',), ('div class="wrapper"', 'div class="article-text"'),
    ("div", "div"), ("div",), ("div", "article"), ("div", "div", "div"), ("div", "section", "div"), ('div id="page"',), ('div class="site-main"',), ('div class="plum"',), ('div class="x7"', "div"), ('section id="quay"',),
    ('div class="container"', 'main role="main"', "section"), ('div class="story"',), (),
)

#: Elements that hold boilerplate: menus, headers, footers, sidebars, notices, adverts, forms, reader comments.
_OTHER = (
    "nav", 'div class="menu"', 'ul class="navigation"', 'div class="breadcrumbs"', 'div class="navbar"',
    "header", 'div class="site-header"', 'div id="header"', 'div class="masthead banner"',
    "footer", 'div class="footer"', 'div id="page-footer"', 'div class="copyright legal"',
    "aside", 'div class="sidebar"', 'div class="related links"', 'div class="widget"', 'div class="share social"',
    'div class="cookie-notice"', 'div class="notice"', 'div id="consent-banner"', 'div role="alert"', 'div class="popup modal"',
    'div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="promo sponsored"',
    "form", 'form class="newsletter subscribe"', 'div class="login signup"', 'form class="search"',
    'section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="comment"', 'div class="replies disqus"',
)
_FILLINGS = (
    f"<p>{_TEXT}</p>",
    f"{_TEXT}",
    '<ul><li><a href="/a">Boats</a></li><li><a href="/b">Market</a></li></ul>',
    f"<h3>{_SHORT}</h3><p>{_TEXT}</p><p>{_TEXT}</p>",
    f"<p>{_TEXT}</p><p>{_TEXT}</p>",
    f'<h1>{_SHORT}</h1><a href="/">Home</a>',
    f"<h2>{_SHORT}</h2><div><p>{_TEXT}</p><p>{_TEXT}</p></div>",
)
_BLOCKS = (
    ("h1", _SHORT), ("p", _TEXT), ("p", f"{_TEXT} {_TEXT}"), ("h2", _SHORT), ("p", f'See <a href="/c">the market</a>. {_TEXT}'),
    ("blockquote", _TEXT), ("li", _SHORT), ("p", _SHORT), ("h3", _SHORT), ("pre", _TEXT), ("p", _TEXT), ("td", _SHORT), ("div", _TEXT),
)


def _inside(tags: tuple[str, ...], content: str) -> str:
    for tag in reversed(tags):
        content = f"<{tag}>{content}</{tag.split()[0]}>"
    return content


def labelled_pages() -> list[str]:
    """Pages with every kind of boilerplate before, within and after every kind of main text.

    On every eighth page one of them is longer than the main text, as reader comments often are.
    """
    pages, others, fillings = [], cycle(_OTHER), cycle(_FILLINGS)
    for turn in range(4):
        for main in _MAIN:
            before, within, after = (
                "".join(_inside((tag,), next(fillings)) for tag in islice(others, n)) for n in (3, 1, 3)
            )
            if len(pages) % 8 == 7:
                after += _inside((next(others),), next(fillings) * 12)
            text = [f"<{tag} {LABEL}>{words}</{tag}>" for tag, words in _BLOCKS[: 5 + 3 * (turn % 4)]]
            text.insert(len(text) // 2, within)
            pages.append(f"<html><body>{before}{_inside(main, ''.join(text))}{after}</body></html>")
    return pages
