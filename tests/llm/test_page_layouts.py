"""Main text of made-up pages in many layouts, and of broken markup."""

import time

import pytest

from wayfarer.llm import main_text

OPENED = "The harbour opened again on Monday, after three weeks of repairs to the northern wall."
WAITED = "Ships waited outside the bay for most of the morning, but by noon the first two had moored."
COST = "Officials said that the work, which cost less than planned, will be finished in autumn."
TITLE = "Harbour opens"
STORY = f"<h1>{TITLE}</h1><p>{OPENED}</p><p>{WAITED}</p><p>{COST}</p>"
LINES = [TITLE, OPENED, WAITED, COST]
NAV = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/about'>About</a></li></ul></nav>"
FOOT = "<footer><p>&copy; 2026 Harbour Times. All rights reserved.</p></footer>"
POPULAR = "<h3>Popular</h3><ul><li><a href='/1'>Ten tips</a></li><li><a href='/2'>Best cafes</a></li></ul>"

PAGES = {
    "main without a sidebar": (f"{NAV}<main class='content no-sidebar'>{STORY}</main>{FOOT}", LINES),
    "body with a sidebar": (f"<body class='single has-sidebar'>{NAV}<div class='content'>{STORY}</div><div class='sidebar'>{POPULAR}</div>{FOOT}", LINES),
    "form around the page": (f"<form id='aspnetForm' method='post' action='/'>{NAV}<div id='content'>{STORY}</div>{FOOT}</form>", LINES),
    "button without end tag": (f"{NAV}<button class='menu-toggle'>Menu<div class='content'>{STORY}</div>{FOOT}", LINES),
    "headline in a header": (f"{NAV}<article><header><h1>{TITLE}</h1></header><p>{OPENED}</p><p>{WAITED}</p></article>{FOOT}", LINES[:3]),
    "table layout": (
        "<table width='100%'><tr><td colspan='2'><a href='/'>Home</a> | <a href='/n'>News</a></td></tr>"
        f"<tr><td width='150'><a href='/a'>Archive</a><br><a href='/b'>Links</a></td><td>{STORY}</td></tr></table>",
        LINES,
    ),
    "figure and list": (
        f"{NAV}<article><h1>{TITLE}</h1><p>{OPENED}</p><figure><img src='a.jpg'><figcaption>The northern wall.</figcaption></figure>"
        f"<ul><li>Wall repaired</li><li>Bay open</li></ul></article>{FOOT}",
        [TITLE, OPENED, "The northern wall.", "Wall repaired", "Bay open"],
    ),
    "hosted comments": (
        f"{NAV}<div class='post-content'>{STORY}</div><div id='disqus_thread'><div class='post'><a href='/u/1'>Anna</a><p>Great news, finally!</p></div>"
        f"<div class='post'><a href='/u/2'>Ben</a><p>I doubt that it lasts.</p></div></div>{FOOT}",
        LINES,
    ),
    "advert without a telling name": (f"{NAV}<article>{STORY}</article><div class='anzeige'><a href='http://ad'>Cheap flights from 9.99</a></div>{FOOT}", LINES),
    "grid": (f"<div class='container'><div class='row'><div class='col-md-8'>{STORY}</div><div class='col-md-4'>{POPULAR}</div></div></div>{FOOT}", LINES),
    "no names at all": (f"<div><a href='/'>Home</a> <a href='/n'>News</a></div><div>{STORY}</div><div>&copy; 2026 Harbour Times</div>", LINES),
    "aside in the article": (f"{NAV}<article><h1>{TITLE}</h1><p>{OPENED}</p><aside>{POPULAR}</aside><p>{WAITED}</p></article>{FOOT}", LINES[:3]),
    "cookie notice": (
        f"<div class='cookie-banner'><p>We use cookies to improve your visit. By going on you accept our terms.</p><button>Accept</button></div>{NAV}<main>{STORY}</main>",
        LINES,
    ),
    "newsletter in the article": (f"{NAV}<section class='story'>{STORY}<div class='newsletter-signup'><p>Get our news every morning.</p><input></div></section>", LINES),
    "no optional tags": (f"<!doctype html><title>x</title><nav><a href=/>Home</a></nav><article><h1>{TITLE}</h1><p>{OPENED}<p>{WAITED}<p>{COST}</article><footer>us", LINES),
    "comment section": (
        f"{NAV}<article>{STORY}</article><section class='comments-area'><h2>2 comments</h2><ol><li><p>I was there, it was loud.</p><a href='#r'>Reply</a></li>"
        f"<li><p>Nice pictures, thank you.</p><a href='#r'>Reply</a></li></ol></section>{FOOT}",
        LINES,
    ),
    "menu only": (f"{NAV}{FOOT}", []),
    "one paragraph": (f"{NAV}<article><p>{OPENED}</p></article>{FOOT}", [OPENED]),
    "wrappers": (f"<div><div><div><div>{NAV}<div><div>{STORY}</div></div>{FOOT}</div></div></div></div>", LINES),
    "other language's names": (f"<div id='kopf'><a href='/'>Start</a></div><div id='inhalt'>{STORY}</div><div id='fuss'><a href='/i'>Impressum</a></div>", LINES),
}


@pytest.fixture(scope="module")
def model():
    return main_text.fit_page_model()


def extract(model, page):
    elements, runs = main_text.read_page(page)
    stays = main_text.chosen(elements, model.trees.log_odds(main_text.describe(elements, model.meaning)))
    return [text for owner, text in runs if stays[owner]]


@pytest.mark.parametrize("layout", PAGES)
def test_layout(model, layout):
    page, lines = PAGES[layout]
    assert extract(model, page) == lines


@pytest.mark.parametrize("piece", ["<a ", "<div>", '<a "', '<a href="', "<p>x", "</div>", "<!--", "<button>", "<svg>", "<script>"])
def test_broken_markup_takes_linear_time(model, piece):
    begin = time.monotonic()
    extract(model, piece * ((1 << 20) // len(piece)))
    assert time.monotonic() - begin < 30
