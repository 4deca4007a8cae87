"""Main text of pages made up for the test."""

from lendflow.llm.html_text import article_tree, decide, extract_text, main_text, LABELLED_BLOCKS

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p><p>no";</script></head>
<body><header>Site name</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>hidden</p> -->
<div class="ad">Buy this now, it is a long advert with many words that would pass for an article by its length alone.</div>
<article><h1>Head &amp; line</h1><p><b>First
 paragraph&nbsp;with <i>marks</i> and 1 < 2.<br>Same block.<p>Yes.</p><form><input name=q>Send</form>
<aside>Beside</aside><p title="a > b">Last one.</p><section id="comments"><p>I read it, and I think it is a fine text.</p></section>
</article><div class="cookie-notice">We use cookies.</div><footer>&copy; site</footer></body></html>"""


def test_only_the_article_stays():
    assert main_text(PAGE) == "Head & line\nFirst paragraph with marks and 1 < 2. Same block.\nYes.\nLast one."


def test_pages_without_an_article_element():
    long = "word " * 60
    html = f"<body><ul><li><a href=x>One</a><li><a href=y>Two</a></ul><p>{long}</p><p>Short one.</p><p>{long}</p><p><a>More</a></p></body>"
    assert main_text(html) == "\n".join([long.strip(), "Short one.", long.strip()])


def test_broken_and_empty_pages():
    assert main_text("") == main_text("<html><nav>x</nav>") == ""
    assert main_text("<article><p>cut off") == "cut off"
    assert main_text("<article>text<script>never closed <p>x</p>") == "text"
    assert main_text("<article><p>a</div></span></p><p>b<!-- open") == "a\nb"
    assert len(main_text("<article>" + "<p>x " * 20_000)) == 39_999


def test_names_around_the_article():
    inner = "<article><p>The text.</p><aside><article>Teaser</article></aside></article><div id=comments><article>Me too</article></div>"
    for start in ('<body class="has-sidebar">', "<body><form>", '<div class="page with-sidebar">'):
        assert main_text(f"{start}<nav>Menu</nav>{inner}") == "The text."
    long = "word " * 60
    assert main_text(f"<aside><article>Teaser</article></aside><p>{long}</p>") == long.strip()


def test_skipped_elements_without_end():
    for icon in ("<svg class=x />", "<button>", "<button/>", "<svg><svg/>a<svg>b</svg></svg>"):
        assert main_text(f"<article><p>One.</p>{icon}<p>Two.</p><button>Send</button><svg>x</svg><p>Three.</p>") == "One.\nTwo.\nThree."
    assert main_text("<article>" + "<button><svg>x " * 20_000).count("x") == 20_000


def test_tree_knows_its_table():
    assert all(decide(article_tree(), row[:-1]) == row[-1] for row in LABELLED_BLOCKS)


def test_column(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None), (2, None)], "page_id int, html string")
    rows = df.select("page_id", extract_text("html").alias("text")).collect()
    assert sorted((r.page_id, r.text.count("\n")) for r in rows) == [(1, 3), (2, 0), (2, 0)]
