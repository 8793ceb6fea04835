"""Main text of web pages: layouts held out from training, and hand-made pages."""

from __future__ import annotations

import random

import numpy as np

from blotter.llm import html

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header class="top"><a href=/>Home</a> Site</header>
<div class="cookie-banner"><p>We use cookies.</p><button>OK</button></div><script>var t="</p>";</script>
<main><h1>Title &amp; more</h1><p>First <b>para</b>
graph &#233;.<!-- hidden --><aside class="ad">Buy!</aside><p>Second, with <a href=x>a link</a>.<ul><li>one<li>two</ul></main>
<section id="comments"><div class="comment"><p>Nice post.</p></div></section><footer>&copy; 2020</footer></body></html>"""


def test_hand_made_page():
    model = html.fit_sections()
    texts = html.main_text([PAGE, None, "", "plain &lt;text&gt;", "<p>only", "<div class='nav'><a>x</a><a>y</a></div>", "<"], model)
    assert texts[0] == "Title & more\n\nFirst para graph é.\n\nSecond, with a link.\n\none\n\ntwo"
    assert texts[1:5] == ["", "", "plain <text>", "only"]
    assert texts[5] == ""


def test_held_out_layouts():
    model, chance, right = html.fit_sections(), random.Random(77), 0
    for _ in range(100):
        page = html._LabelledPage(html._example(chance))
        good = model.probability(html.features(page)).clip(1e-9, 1 - 1e-9)
        kept = html.decode(np.array(page.parents), np.log(good / (1 - good)))
        right += page.text(kept) == page.text(np.array(page.main))
    assert right >= 95


def test_no_section_outlives_its_parent():
    kept = html.decode(np.array([-1, 0, 1, 1, 0]), np.array([1.0, -5.0, 3.0, 1.0, -0.5]))
    assert kept.tolist() == [True, False, False, False, False]
    kept = html.decode(np.array([-1, 0, 1, 1]), np.array([1.0, -2.0, 3.0, -1.0]))
    assert kept.tolist() == [True, True, True, False]


def test_deep_and_unclosed_markup(spark):
    deep = "<div>" * 3000 + "<p>text" + "</div>" * 10
    pages = spark.createDataFrame([(1, "u", deep, None), (2, None, None, None), (3, "u", '<a href="x>y' * 200, None)],
                                  "page_id bigint, url string, html string, text string")
    rows = html.extract_text(pages).collect()
    assert len(rows) == 3 and all(r.n_chars == len(r.text) for r in rows)
    assert html.extract_text(pages.limit(0)).count() == 0


def test_head_without_end_tag():
    model = html.fit_sections()
    head = "<html><head><meta charset=utf-8><title>T</title><script>var x;</script><style>p{}</style>\n"
    pages = [head + rest for rest in ("<body><p>Text.</p>", "<p>Text.</p>", "Text.", "<noscript><link href=x><body><p>Text.</p>",
                                      "</head><body><p>Text.</p>")]
    assert html.main_text(pages, model) == ["Text."] * 5


def test_stray_quotes_do_not_swallow_text():
    # The slips in these tags are made up.
    page = html.Page("""<p><a href="x"">one</a> <a href="y"">two</a> <b it's>three</b> <b title='>' id = ">">four</b> <i a=b"c>five</i> it's""")
    assert page.text(np.array([True] * len(page.tags))) == "one two three four five it's"


def test_class_words_do_not_outweigh_the_article():
    """Layouts as themes write them, not as the training pages are composed; all texts are made up."""
    model = html.fit_sections()
    body = [f"Paragraph {i} says something at length, as articles do, and ends." * 4 for i in range(5)]
    blocks = "<h2>Heading</h2>" + "".join(f"<p>{b}" for b in body)
    around = '<div id=top><a href=/>Home</a> <a href=/n>News</a></div>{}<div class="footer">About us</div>'
    for name in ("has-sidebar", "no-comments", "header-fixed", "menu-open content", "sidebar-layout", "with-banner"):
        pages = [f'<div class="{name}">{blocks}</div>', around.format(f'<div class="{name}">{blocks}</div>')]
        assert html.main_text(pages, model) == ["\n\n".join(["Heading", *body])] * 2, name


def test_table_cells_stay_apart():
    page = html.Page("<table><tr><th>Name<th>Value<tr><td>a</td><td>1</td></tr></table>")
    assert page.text(np.array([True] * len(page.tags))) == "Name Value\n\na 1"
