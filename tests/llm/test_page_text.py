from selleratlas.llm.page_text import FEWEST_PAGES, main_texts

SCHEMA = "page_id long, url string, html string, text string"


def texts(spark, pages):
    """Text of each page by id. The pages are made up for the tests."""
    rows = [(i, url, html, "x") for i, url, html in pages]
    found = main_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def test_repeated_branches_go_without_a_telling_name(spark):
    page = "<body><div>Call us now</div><div class=x><h2>Story {0}</h2><p>Words of {0}.<p>More of {0}, and a line that many share</div><div class=y>Shop {1}</div></body>"
    pages = [(i, "http://a.example/%d" % i, page.format(i, i % 2)) for i in range(4 * FEWEST_PAGES)]
    found = texts(spark, pages + [(99, "http://b.example/", page.format(99, 0))])
    assert found[5] == "Story 5\nWords of 5.\nMore of 5, and a line that many share"
    # One page of a host can't show what repeats there.
    assert found[99].startswith("Call us now\nStory 99")


def test_declared_branches_go_on_any_site(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
      <header>Site</header><nav><ul><li>Home<li>About</ul></nav><div class="cookie-notice">We use cookies</div><div>Outside</div>
      <article><header><h1>A &amp; B</h1></header><p>One <b>bold
      word<br>next&nbsp;line<p>Two<script>var t="</p>";</script></p><div id="adBox2">Buy</div><form><label>Mail</label></form>
      <table><tr><td>c1<td>c2</table></article>
      <section id=comments><article>First!</article></section><footer>&copy; us</footer></body></html>"""
    assert texts(spark, [(1, "https://c.example/x", page)]) == {1: "A & B\nOne bold word next line\nTwo\nc1\nc2"}


def test_copied_article_stays(spark):
    page = "<body><nav>Menu {0}</nav><article><p>The same story everywhere</article>"
    found = texts(spark, [(i, "http://a.example/", page.format(i)) for i in range(3 * FEWEST_PAGES)])
    assert set(found.values()) == {"The same story everywhere"}


def test_odd_rows(spark):
    long = "word " * 200_000
    pages = [(1, None, None), (2, "no address", ""), (None, "http://a.example", "plain &lt;text"), (4, "http://a.example", f"<p>{long}"), (5, "", "<div>" * 3000 + "deep"), (5, "", "<div>" * 3000 + "deep"), (6, None, "</p></div><p"), (7, "http://a.example", "<nav>only a menu</nav>")]
    assert texts(spark, pages) == {1: "", 2: "", None: "plain <text", 4: long.strip(), 5: "deep", 6: "", 7: ""}
    assert main_texts(spark.createDataFrame([], SCHEMA)).count() == 0
