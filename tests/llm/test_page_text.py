import pytest

from layercake.llm import page_text
from layercake.llm.page_text import extract_text, infer_wrappers, main_text
from tests.llm.documents import prose

PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style><script>var a="</p><article>no";</script></head>
<body class="has-sidebar-left"><header><h1>Site</h1></header><nav><ul><li><a href="/a>b">no</a></li></ul></nav>
<div class="cookie-notice">no</div><article id=post><header><h1>A &amp; B</h1></header><p><b>one
 two<br>three<p>f&uuml;r <a href=x>li<i>nk</i></a>s &#8364;&nbsp;5</p><div class="ad">no</div><form><label>no</label></form>
<ul><li>x<li>y</ul><!-- <p>no</p> --><table><tr><td>1<td>2</table>
<section class="post-comments"><article><p>no</p></article></section></article><aside><article>no</article></aside>
<footer>no</footer>"""


def test_article_blocks_in_order():
    assert main_text(PAGE) == "A & B\n\none two three\n\nfür links € 5\n\nx\n\ny\n\n1 2"


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p>") == main_text("<nav>a</nav>") == ""
    assert main_text("just text") == "just text"
    assert main_text("a < b <p class='x\">c") == "a < b\n\nc"
    assert main_text("<form><main><p>kept</main></form>") == "kept"
    long = " ".join(["word"] * 200_000)
    assert main_text(f"<article>{'<div>' * 500}{long}") == long


def unmarked(k):
    """A page that marks no article; the slogan is the same everywhere, the teaser and the text are not."""
    note = f"<div class=box>{prose(k, 5)}</div>" if k % 2 else ""
    return f"<div class=top>The same slogan</div>{note}<div class=body><p>{prose(k, 80)}</p><p>{prose(50 + k, 90)}</p></div>"


def test_wrappers_tell_template_from_text(spark):
    pages = [(k, f"https://a.example/{k}", unmarked(k), "x") for k in range(8)]
    pages += [(100, "HTTPS://A.EXAMPLE:80/x", None, "x"), (101, None, PAGE, "x"), (101, None, PAGE, "x"), (102, "no host", "", None)]
    table = spark.createDataFrame(pages, "page_id int, url string, html string, host string").repartition(3)
    places = {r.path: r for r in infer_wrappers(table.where("page_id < 8")).collect()}
    assert set(places) == {"/div.top", "/div.box", "/div.body/p"}
    assert places["/div.top"].constant and not places["/div.top"].optional
    assert places["/div.box"].optional and not places["/div.box"].repeated
    assert places["/div.body/p"].repeated and not places["/div.body/p"].constant
    rows = extract_text(table).collect()
    assert extract_text(table).columns == ["page_id", "url", "html", "host", "text"]
    expected = {k: f"{' '.join(prose(k, 80).split())}\n\n{' '.join(prose(50 + k, 90).split())}" for k in range(8)}
    expected |= {100: "", 101: main_text(PAGE), 102: ""}
    assert len(rows) == 12 and all(r.text == expected[r.page_id] for r in rows)
    assert extract_text(table.where("false")).count() == 0


def test_all_kinds_of_blocks_of_an_unmarked_article(spark):
    def page(k):
        text = [" ".join(prose(s + k, n).split()) for s, n in ((0, 90), (100, 4), (200, 90), (300, 5), (400, 6))]
        body = "<p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}</li></ul><pre>{}</pre>".format(*text)
        return f"<div class=top>The same slogan</div><div class=body>{body}</div><div class=box>{prose(500 + k, 5)}</div>", "\n\n".join(text)

    table = spark.createDataFrame([(k, "https://a.example/", page(k)[0]) for k in range(8)], "page_id int, url string, html string")
    assert {r.page_id: r.text for r in extract_text(table).collect()} == {k: page(k)[1] for k in range(8)}


def test_wrappers_count_on_pages_with_article_elements_too(spark):
    def text(k, words):
        return " ".join(prose(k, words).split())

    pages = [(k, "https://a.example/", f"<article><p class=hint>Read our rules</p><p>{text(k, 50)}</p></article>") for k in range(6)]
    for k in range(10, 16):
        teasers = [f"<article><p>{text(s + k, 6)}</p></article>" for s in (100, 200)]
        pages.append((k, "https://b.example/", f"{teasers[0]}<div class=body><p>{text(k, 90)}</p><h2>More</h2></div>{teasers[1]}"))
    table = spark.createDataFrame(pages, "page_id int, url string, html string")
    rows = {r.page_id: r.text for r in extract_text(table).collect()}
    assert rows == {k: text(k, 50) for k in range(6)} | {k: f"{text(k, 90)}\n\nMore" for k in range(10, 16)}


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class=body>{}</div>"])
@pytest.mark.parametrize("limit", [page_text.BROADCAST_BYTES, -1])
def test_headings_that_all_articles_share_stay(spark, monkeypatch, around, limit):
    monkeypatch.setattr(page_text, "BROADCAST_BYTES", limit)

    def page(k):
        one, two = (" ".join(prose(s + k, 60).split()) for s in (0, 100))
        body = around.format(f"<h2 class=part>Background</h2><p>{one}</p><h2>Results</h2><p>{two}</p><ul><li>The end</ul>")
        return f"<div class=top>The same slogan</div>{body}", f"Background\n\n{one}\n\nResults\n\n{two}\n\nThe end"

    # A host with four pages and one with eight have the same kind of text.
    pages = [(k, f"https://{'a' if k < 4 else 'b'}.example/", page(k)[0]) for k in range(12)]
    rows = extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    got = {r.page_id: r.text for r in rows}
    assert got == {k: page(k)[1] for k in range(12)}
