import pytest

from keyflux.llm import html_text

# Made-up pages: an article in different layouts, with everything around it that readers skip.
FIRST = "The river rose, slowly at first, and then it flooded the lower fields near the old mill."
SECOND = "Nobody had seen such a spring before, said the miller, who had kept records for fifty years."
ARTICLE = f"<h1>High &amp; dry</h1><p>{FIRST}<p>Short.</p><ul><li>One<li>Two</ul><p>{SECOND}</p>"
TEXT = f"High & dry\n{FIRST}\nShort.\nOne\nTwo\n{SECOND}"
NOISE = (
    '<nav><ul><li><a href="/a">Home, sweet home, and everything else that a long menu entry can say</a></ul></nav>'
    '<div class="cookie-notice"><p>We use cookies, and many of them, to make this page work for you.</p></div>'
)
AFTER = (
    '<div id="comments"><p>First, great read, thanks, I really, truly, honestly enjoyed all of it, every word.</p></div>'
    "<aside><p>Other stories, on other rivers, in other years, which you may want to read as well.</p></aside>"
    "<form><p>Sign up, it is free, and you get a letter, every week, from all of us here.</p></form><footer>Imprint</footer>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>t</title></head><body>{NOISE}<article>{ARTICLE}</article>{AFTER}</body></html>",
        f"<body>{NOISE}<main><div class='text'>{ARTICLE}</div></main>{AFTER}",
        f"<body>{NOISE}{ARTICLE}{AFTER}",
        f"<article>{NOISE}<script>if (a < b) document.write('<p>x</p>')</script><style>p{{}}</style>{ARTICLE}{AFTER}</article>",
        f"<div><div>{NOISE}</div><div><section>{ARTICLE}</section></div><div>{AFTER}</div></div>",
        f"<html><head><title>t</title><body>{NOISE}<article>{ARTICLE}</article>{AFTER}",
        f"<head><title>t</title><meta charset=utf-8><div>{ARTICLE}</div>{AFTER}",
        f"<body>{NOISE}<div class='no-sidebar'>{ARTICLE}</div>{AFTER}",
        f"<body>{NOISE}<div class='content sidebar-right'>{ARTICLE}</div>{AFTER}",
        f"<body>{NOISE}<div class='post comments-open'>{ARTICLE}</div>{AFTER}",
        f"<article>{ARTICLE}</article><div>Copyright 2020 Example Inc. All rights reserved.</div><div><h3>Subscribe</h3>to our letter</div>",
        "<div><b>" * 600 + f"<article>{ARTICLE}<script>var a = 1, b = 2</script></article>{AFTER}",
        f"<body><div class='widget'>{ARTICLE}</div><footer>Imprint</footer>",
    ],
)
def test_keeps_the_article_alone(page):
    assert html_text.main_text(page) == TEXT


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("Hello &lt;you&gt;", "Hello <you>"),
        ("<p>a<b>b</b> \n c<br>d</p>", "ab c d"),
        ("<nav>menu</nav>", ""),
        ("<p" + ">" * 3 + "<<a", ">><<a"),
    ],
)
def test_odd_pages(page, text):
    assert html_text.main_text(page) == text


def test_short_sections_around_the_best_container_are_kept():
    links = '<div><a href="/a">One story</a> <a href="/b">Another story</a></div>'
    inner = f"<div>{f'<p>{FIRST}</p>' * 10}</div><h2>After</h2><ul><li>One</ul>See <a href='/c'>this</a> map, too."
    page = f"<body>{NOISE}<div>{inner}</div>{links}<div><p>The end.</p></div>{AFTER}"
    assert html_text.main_text(page) == "\n".join([FIRST] * 10 + ["After", "One", "See this map, too.", "The end."])


def test_very_deep_and_very_long_pages():
    assert html_text.main_text("<b>" * 50_000 + "<p>deep" * 2000).count("deep") == 2000
    assert html_text.main_text(f"<p>{FIRST}</p>" * 20_000).count("\n") == 19_999
    assert html_text.main_text("<ul><li>a, b" * 20_000 + "</p></i>" * 20_000).count("a, b") == 20_000


def test_extract_keeps_one_row_for_each_page(spark):
    rows = [(1, "u", f"<p>{FIRST}"), (1, "u", f"<p>{FIRST}"), (2, None, None), (None, "v", "")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id int, url string, html string, text int")
    found = [tuple(r) for r in html_text.extract(pages).collect()]
    assert sorted(found, key=str) == sorted([(1, "u", FIRST)] * 2 + [(2, None, ""), (None, "v", "")], key=str)
    assert html_text.extract(pages.limit(0)).count() == 0
