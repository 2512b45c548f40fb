"""Main text of made-up pages, with and without article tags."""

from __future__ import annotations

import random

from gridstack.llm.page_text import host_templates, main_text, page_texts
from gridstack.llm.page_trees import Matching, page_tree


def texts(tree):
    return [block.text for block in tree.blocks()]


def test_blocks_of_badly_closed_markup():
    page = "<p>One &amp; <b>two<br>three <p>four<!-- <p>no --><li>a<li>b</div><script>x = '<p>no</p>'</script><td>&#8364;&nbsp;5 < 6 <a href='>'>l"
    assert texts(page_tree(page)) == ["One & two three", "four", "a", "b", "€ 5 < 6 l"]
    assert texts(page_tree("<div>" * 5000 + "deep" + "<p>" * 3 + "er")) == ["deep", "er"]
    assert texts(page_tree("<script>never closed <p>text")) == texts(page_tree("")) == []


def test_matching_keeps_order_and_takes_equal_texts():
    left = page_tree("<div><p>a</p><p>same</p></div><ul><li>x</li></ul>")
    right = page_tree("<div><p>b</p><p>c</p><p>same</p><p>d</p></div><hr><ul><li>y</li><li>x</li></ul>")
    pairs = [(a.text, b.text) for a, b in Matching().pairs(left, right)]
    assert ("same", "same") in pairs and ("x", "x") in pairs and len(pairs) == 3


def test_an_article_without_what_is_around_it():
    page = """<body><header><h1>Site</h1></header><nav><a>Home</a></nav><div class="cookieNotice">We use cookies</div>
        <main><article><header><h1>Title</h1></header><p>First&nbsp;
        line</p><div class="ad-box"><p>Buy</p></div><aside>More</aside><form><p>Your mail</p></form><ul><li>One<li>Two</ul>
        <p hidden>No</p><section id="comments"><article><p>{}</p></article></section></article></main><footer>End</footer>"""
    assert main_text(page.format("A reader says " * 50)) == "Title\nFirst line\nOne\nTwo"


def test_a_page_without_article_tags():
    body = "".join(f"<div>Sentence {i} of a text that goes on for some time.</div>" for i in range(5))
    page = f"<div id=top><a>Home</a> <a>News</a></div><h1>Title</h1><div id=c><div><h2>Part</h2>{body}</div></div><div>Short line</div>"
    found = main_text(page).split("\n")
    assert found[:3] == ["Title", "Part", "Sentence 0 of a text that goes on for some time."] and len(found) == 7


def test_repeated_blocks_of_a_host_are_template(spark):
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice("ba Ko mi tü re lo na ti ron".split()) for _ in range(n))
    same = "<div>Made with care in a small town, all rights reserved.</div>"
    bodies = [[say(20) for _ in range(rng.randint(2, 9))] for _ in range(12)]
    # Copies of one article may not turn its text into template.
    bodies += [bodies[3]] * 20
    page = "<div><div>{}</div>" + same + "</div>"
    rows = [(i, f"http://A.example/{i}?x", page.format("".join(f"<p>{line}</p>" for line in body))) for i, body in enumerate(bodies)]
    rows += [(100, "http://b.example/", same), (101, None, None), (102, "no host", ""), (102, "no host", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    assert [tuple(row) for row in host_templates(pages).collect()] == [("a.example", ["Made with care in a small town, all rights reserved."])]
    found = sorted((row.page_id, row.text) for row in page_texts(pages).collect())
    assert found[: len(bodies)] == [(i, "\n".join(body)) for i, body in enumerate(bodies)]
    assert found[len(bodies) :] == [(100, "Made with care in a small town, all rights reserved."), (101, ""), (102, ""), (102, "")]
    assert page_texts(pages.limit(0)).collect() == []
