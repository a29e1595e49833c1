from functools import reduce

from ownerpulse.llm import wrappers

PAGE = """<html><head><title>No</title><style>p{}</style></head><body class="with-sidebar"><nav><ul><li><a href="/">Home</a><li>News</ul></nav>
<div class="ad">Buy</div><article><header><h1>Big &amp; small</h1></header>%s<section class="comments"><p>First!</p></section></article>
<form>Name<input></form><footer>&copy; Us</footer></body></html>"""


def _marks(*pages):
    wrapper = reduce(wrappers.align, map(wrappers.stream, pages))
    return [(x.path, x.text is None, x.mark) for x in wrapper], wrappers.template(wrapper)


def test_alignment_makes_slots_and_groups_optional_or_repeated():
    page = "<body><div>Site</div><p>a%d</p>%s<ul><li>Call us</ul></body>"
    found, template = _marks(page % (1, ""), page % (2, "<p>b</p><p>c</p>"), page % (3, "<h2>New</h2>"))
    assert found == [("body/div/#", False, ""), ("body/p", True, "+"), ("body/h2", False, "?"), ("body/ul/li", False, "")]
    assert template == {wrappers._text_id("Site"), wrappers._text_id("Call us")}


def test_headings_shared_by_articles_stay(spark):
    """Only alignment can tell template text from the rest here: no element has a telling name, and no two pages have the same elements."""
    recipe = "<div>Great Site</div><article><h1>Dish %d</h1><h2>Ingredients</h2>%s<h2>Method</h2><p>Cook %d.</p></article><div>Call us</div>"
    plain = "<div>Great Site</div><div><h1>Dish %d</h1>%s</div><div>Call us</div>"
    for pages in (2, 4, 9):
        steps = ["<p>Step.</p>" * i for i in range(pages)]
        found = _texts(spark, [("http://a.example/", recipe % (i, s, i)) for i, s in enumerate(steps)])
        assert found == [" ".join([f"Dish {i} Ingredients", *["Step."] * i, f"Method Cook {i}."]) for i in range(pages)]
        found = _texts(spark, [("http://b.example/", plain % (i, f"<p>Part {i}.</p>" * i)) for i in range(pages)])
        want = [" ".join([f"Dish {i}", *[f"Part {i}."] * i]) for i in range(pages)]
        assert found == (want if pages > 2 else [f"Great Site {w} Call us" for w in want])


def test_many_copies_of_a_page_are_one_page(spark):
    page = "<div><p>Story %d is told here.</p></div>"
    assert _texts(spark, [("http://a.example/", page % (i // 30)) for i in range(31)]) == ["Story 0 is told here."] * 30 + ["Story 1 is told here."]


def test_main_text_of_pages(spark):
    pages = [
        ("http://a.example/1", PAGE % "<p>One  <b>t</b>wo\n<br><p>x &lt; y", "Big & small One two x < y"),
        ("http://a.example/2", PAGE % "<p>Only</p><script>var a = '<p>no</p>';</script><!-- <p>no -->", "Big & small Only"),
        ("http://b.example/", "<div id=sidebar>Side</div><div id=content><p>Plain page</div><div class='cookie-notice'>OK?</div>", "Plain page"),
        ("http://b.example/", "just text", "just text"),
        (None, None, ""),
        ("http://c.example/", "", ""),
        ("http://c.example/", "<p>cut <a href='", "cut <a href='"),
    ]
    table = spark.createDataFrame([(i, u, h, "x") for i, (u, h, _) in enumerate(pages)], "page_id int, url string, html string, text string")
    found = {r.page_id: r.text for r in wrappers.extract(table).collect()}
    assert found == {i: t for i, (_, _, t) in enumerate(pages)}
    assert wrappers.extract(table.where("page_id > 99")).count() == 0


def _texts(spark, pages):
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id int, url string, html string")
    return [r.text for r in wrappers.extract(table).orderBy("page_id").collect()]


def test_text_on_all_pages_of_a_host_is_dropped(spark):
    page = "<div class=topbar>Great Site</div><div><p>Story %d is told here.</p><p>Call us today!</p></div>"
    pages = [("http://a.example/", page % i) for i in range(4)] + [("http://b.example/", page % 0)] * 4
    found = _texts(spark, pages)
    assert found[:4] == [f"Story {i} is told here." for i in range(4)]
    assert found[4:] == ["Great Site Story 0 is told here. Call us today!"] * 4  # copies of one page show no template


def test_names_and_forms_do_not_discard_main_text(spark):
    kinds = {
        "a": "<nav>Menu</nav><div class='content with-sidebar'><p>Story %d is told here.</div><div class=sidebar>Side %d</div>",
        "b": "<form><div class=menu>Menu</div><div><p>Story %d is told here.</div><div class=sidebar>Side %d</div></form>",
        "c": "<article><section id='search-algorithms'>Story %d is told here.</section><section id='comments'>Side %d</section></article>",
        "d": "<div class=widget><p>Story %d is told here.</div><div class=sidebar>Side %d</div>",
    }
    for pages in (1, 4):
        found = _texts(spark, [(f"http://{k}.example/", html % (i, i)) for k, html in kinds.items() for i in range(pages)])
        assert found == [f"Story {i} is told here." for _ in kinds for i in range(pages)]
