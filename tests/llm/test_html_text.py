import html
import random
import tracemalloc

from fleetpulse.llm.html_text import main_text, read_blocks, text_at

SCHEMA = "page_id long, url string, html string, host int, text string"
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{x:1}</style></head><body class="has-sidebar">
<header><a href="/">Site name</a></header><nav><ul><li>Home<li>About</ul></nav><div class="cookie-notice">We use cookies</div>
<div class="ad">Buy this now, it is cheap and good and long enough to mislead anybody who counts letters only</div>
<article><header><h1>Title &amp; more</h1></header><script>var t="</p>";</script>
<p><b>First   line<br><p>Second&nbsp;line with <i>sty</i>le<!-- no --> &#233;t&eacute; &lt;b&gt;</p><ul><li>one<li>two</ul>
<form><input name=q><label>Search</label></form><div class="share-buttons">Share me</div><p>Last, 1 &lt; 2 &copy;
</article><section id="comments"><article><p>I disagree</p></article></section><aside>Other news</aside><footer>&copy; 2020</footer></body></html>"""
TEXT = "Title & more\nFirst line\nSecond line with style été <b>\none\ntwo\nLast, 1 < 2 ©"


def page(body, extra=""):
    return f'<body><div class="top-{len(extra)}">{extra}</div><div class="text block-{len(body)}"><p>{body}</p></div></body>'


def texts(spark, rows):
    frame = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    return {r.page_id: r.text for r in main_text(frame).collect() if r.n_chars == len(r.text)}


def test_only_the_article_is_kept(spark):
    got = texts(spark, [(1, "https://a.example/x", ARTICLE), (2, None, ARTICLE), (3, "https://a.example/y", ARTICLE[:ARTICLE.index("Last")])])
    assert got == {1: TEXT, 2: TEXT, 3: TEXT[:TEXT.index("\nLast")]}


def test_wrappers_named_like_noise_keep_the_article(spark):
    story = "<h1>Title</h1><p>" + "The story goes on and on. " * 20 + "</p>"
    text = "Title\n" + " ".join(["The story goes on and on."] * 20)
    side = "<div class='sidebar'><p>Other news of today</p></div>"
    talk = "<section id='comments'>" + "<article><p>I disagree with all of this, and at length.</p></article>" * 40 + "</section>"
    bodies = [f"<div class='site has-sidebar'><div class='text'>{story}</div>{side}</div>", f"<form id='form1'><div>{story}</div>{side}</form>",
              f"<div class='elementor-widget'><article>{story}</article></div>{side}", f"<div class='social nav'><div class='related'><main>{story}</main></div></div>{side}",
              f"<div class='widget'><div>{story.replace('h1', 'h2')}</div></div>", f"<div class='text'>{story}</div>{talk}"]
    got = texts(spark, [(n, f"http://h{n}.example/", f"<body>{body}</body>") for n, body in enumerate(bodies)])
    assert got == dict.fromkeys(range(len(bodies)), text)


def test_articles_in_several_containers_stay_whole(spark):
    line = lambda n: f"<p>This is paragraph {n} of the story, and it is long enough to be read as one of its paragraphs.</p>"
    bodies = [f"<div><h1>Title</h1><div class='start'>{line(1)}{line(2)}{line(3)}</div><div class='rest'>{line(4)}</div></div>",
              f"<div class='top'><h1><a href='/'>Title</a></h1></div><div class='lead'>{line(1)}</div><div class='ad'>Buy</div><div class='text'>{line(2)}{line(3)}{line(4)}</div>",
              f"<section><h1>Title</h1></section><div class='one'>{line(1)}{line(2)}</div><div>{line(3)}{line(4)}</div><div class='related'><a href='/more'>{line(5)}</a></div>"]
    got = texts(spark, [(n, f"http://s{n}.example/", f"<body>{body}</body>") for n, body in enumerate(bodies)])
    assert got == dict.fromkeys(range(3), "\n".join(["Title", *(line(n)[3:-4] for n in range(1, 5))]))


def test_deep_nesting_needs_little_memory():
    tracemalloc.start()
    pages = ["<div>" * 50_000 + "deep", "<div class='a'>x" * 50_000, "<b>" * 50_000 + "</i>" * 50_000 + "bold"]
    got = [text_at(read_blocks(page), []) for page in pages]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got[0] == "deep" and got[2] == "bold" and got[1].startswith("x\nx")
    assert peak < 150_000_000


def test_articles_of_random_pages_equal_the_text_they_were_made_of(spark):
    pick = random.Random(8)
    words = ["river", "stone", "a < b", "R&D", "été", "“so”", "x"]
    clutter = ["<nav><a href='/'>Home</a></nav>", "<div class='ads'>Buy this</div>", "<script>if (a<b) {}</script>", "<aside>Other news</aside>", "<!-- <p>no</p> -->"]
    rows, want = [], {}
    for number in range(200):
        parts = [" ".join(pick.choices(words, k=pick.randint(20, 60))) for _ in range(pick.randint(1, 8))]
        blocks = [f"<{tag}>{html.escape(part)}</{tag}>" for part in parts for tag in [pick.choice(["p", "blockquote", "h2", "pre"])]]
        body = "".join(block + pick.choice(["", "\n", *clutter]) for block in blocks)
        rows.append((number, f"http://r{number % 3}.example/{number}", f"<body>{pick.choice(clutter)}<div class='text'>{body}</div>{pick.choice(clutter)}<footer>End</footer>"))
        want[number] = "\n".join(parts)
    assert texts(spark, rows) == want


def test_pages_follow_their_host(spark):
    usual = [(n, f"http://b.example/{n}", page("The story of this page. " * 3, "short")) for n in range(20)]
    odd = (50, "http://B.example:80/odd", page("Brief.", "<p>A long announcement that is the same on each page</p>" * 3))
    assert texts(spark, usual + [odd])[50] == "Brief."
    assert texts(spark, [odd])[50].startswith("A long announcement")


def test_odd_pages(spark):
    rows = [(1, "http://c.example", None), (2, "", ""), (None, None, None), (4, "x", "plain text only"), (5, "http://c.example/?", "<"),
            (6, "http://d.example/", "<p>a < b & c &unknown; <"), (7, "u", "<div" + " a='" * 2000), (8, "u", "<div>" * 3000 + "deep"), (8, "u", "</p></div>end")]
    frame = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    got = sorted(((r.page_id or 0), r.text) for r in main_text(frame).collect())
    assert got == [(0, ""), (1, ""), (2, ""), (4, "plain text only"), (5, "<"), (6, "a < b & c &unknown; <"), (7, ""), (8, "deep"), (8, "end")]
    assert main_text(frame.limit(0)).count() == 0
