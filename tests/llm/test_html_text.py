import html
import re

from changelake.llm.html_text import extract_text
from changelake.llm.queries import html_text

# A made-up page with everything that surrounds an article.
PAGE = """<!doctype html><html><head><title>T</title><script>if (a<b) "</p>"</script></head><body class="with-sidebar">
<header><h2>Site</h2></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
<div id="content"><article class="post"><header><h1>Title {n}</h1></header><p>First&nbsp;  <b>bold</b> &lt;x&gt;
line<p>Second <a href="?a>b">link</a><br>next<!-- <p>no</p> --><div class="share">Share this</div><ul><li>one<li>two</ul>
<form><label>Mail</label><input></form><section id="comments"><p>Nice!</p></section></article></div>
<aside><p>Related</p></aside><footer>&copy; me</footer></body></html>"""


def test_article_without_surroundings(spark):
    pages = [(n, f"http://a.example/{n}", PAGE.replace("{n}", str(n))) for n in range(3)]
    odd = [(7, None, None), (8, "x", ""), (9, "http://b.example", "just text &amp; more"), (10, "http://b.example/2", "<div><p>open <b>tag <p cla"),
           (11, "http://c.example", "<div>" * 3000 + "deep"), (None, "http://c.example", "<p>no id</p>"), (7, None, None)]
    df = spark.createDataFrame(pages + odd, "page_id long, url string, html string")
    got = {(r.id, r.url): r.text for r in extract_text(df).collect()}
    for n in range(3):
        assert got[n, f"http://a.example/{n}"] == f"Title {n}\nFirst bold <x> line\nSecond link next\none\ntwo"
    assert [got[i, u] for i, u, _ in odd] == ["", "", "just text & more", "open tag", "deep", "no id", ""]
    assert extract_text(df.limit(0)).count() == 0


def test_given_pages(spark, odd_root):
    source = {r.page_id: r.html for r in spark.read.parquet(f"{odd_root}/pages.parquet").collect()}
    rows = html_text(spark, odd_root).collect()
    assert len(rows) == spark.read.parquet(f"{odd_root}/pages.parquet").count()
    for r in rows:
        article = re.search("<article>(.*?)(</article>|$)", source[r.page_id] or "", re.S)
        blocks = re.split("</?(?:p|h1)>", re.sub("</?b>|<br>|<[^<>]*$", " ", article[1])) if article else []
        want = "\n".join(" ".join(html.unescape(b).split()) for b in blocks if b.strip())
        assert r.text == want and r.n_chars == len(want)


def texts(spark, pages):
    rows = [(n, f"http://{host}.example/{n}", page) for n, (host, page) in enumerate(pages)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("id").collect()]


def test_text_that_pages_repeat_belongs_to_the_template(spark):
    # Made-up pages whose notice lies in an element without a telling name.
    page = "<body id=p-{0}><div><p>Orders placed today ship on Monday.</div><div><h2>Result</h2><p>Story {0} is told here.</div>{1}</body>"
    pages = [("a", page.format(w, "<div><h2>Result</h2></div>" * (k % 3))) for k, w in enumerate(["one", "two", "three", "four", "five"])]
    copies = [("b", page.format("one", ""))] * 4 + [("b", page.format("two", ""))]
    got = texts(spark, pages + copies + [("a", "<p>No notice on this page.")])
    for k, w in enumerate(["one", "two", "three", "four", "five"]):
        assert got[k].split("\n") == ["Result", f"Story {w} is told here."] + ["Result"] * (k % 3)
    assert all("Story one" in text for text in got[5:9]) and got[10] == "No notice on this page."


def test_sections_named_after_their_headings_stay(spark):
    ids = ["search-algorithms", "navier-stokes", "alert-fatigue", "related-work", "comments"]
    section = "<section id={0}><h2>{0}</h2><p>About {0}.</p></section>"
    page = "<{1}>{0}<div class='share-this'>Share</div><div id=respond>Reply</div></div></article>"
    kinds = ["article", "div class=body role=main"]
    pages = [(f"h{k}", page.format(section.format(i) + section.format("related-work"), kind)) for k, kind in enumerate(kinds) for i in ids]
    got = texts(spark, pages + [("alone", f"<article>{section.format('search')}</article>")])
    assert got == [f"{i}\nAbout {i}.\nrelated-work\nAbout related-work." for i in ids] * 2 + ["search\nAbout search."]


def test_text_after_deep_elements(spark):
    nest = "<div>" * 100 + "deep" + "</div>" * 100
    thread = "<div class=comments>" + nest + "<p>Late comment</p></div>"
    got = texts(spark, [("a", f"<article><p>before</p>{nest}<p>after</p></article><p>outside</p>"), ("b", f"<p>before</p>{thread}<p>after</p>")])
    assert got == ["before\ndeep\nafter", "before\nafter"]


def test_frames_named_after_their_layout_keep_the_article(spark):
    # Made-up pages; the classes describe how the frame around everything looks.
    story = "<h1>Harbour</h1><p>" + "The boats came back before the storm. " * 5 + "</p>"
    rest = "<div class='col-3 sidebar'><p>Weather and tides for the whole week</p></div><footer>Imprint</footer>"
    comments = "<div id=comments class=comments-area>" + "<p>I was there and saw every one of them.</p>" * 40 + "</div>"
    frames = ["<div class='container sidebar-right'>{}</div>", "<div class='post comments-open'>{}</div>", "<div class='page-header-fixed'>{}</div>",
              "<div class=page-header-fixed><div class='w-1/2 sidebar-left'><article>{}</article></div></div>", "<div>{}</div>"]
    got = texts(spark, [(f"h{k}", frame.format(story + rest + comments)) for k, frame in enumerate(frames)])
    assert got[:3] + got[4:] == ["Harbour\n" + ("The boats came back before the storm. " * 5).strip()] * 4
    assert got[3] == got[0]
    assert texts(spark, [("n", "<div class=cookie-notice>We use cookies</div>")]) == [""]


def test_formulas_and_scripts(spark):
    page = ("<p>Area <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math></p><script src=http://c.example/lib/>var a=1;</script>"
            "<script src='x.js'/><p>end</p>")
    assert texts(spark, [("a", page)]) == ["Area a=2\nend"]
