import base64
import hashlib

from pyspark.sql import functions as F

from revlens.llm import html_text, warc
from revlens.session import fresh_dir


def test_archives_return_every_payload(spark):
    # Made-up payloads that hold record magic, whole records and record ends.
    record = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "u1", "plain é"), (2, None, record * 3), (3, "u\r\n3", "WARC/1.0\r\n"), (4, "u4", None), (5, "u5", ""), (6, "u6", "plain é"), (7, "u7", "\r\n\r\n" + record), (None, "u8", "no id")]
    folder = fresh_dir(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), folder)
    rows = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        row = rows[f"<urn:page:{'' if page is None else page}>"]
        payload = (html or "").encode()
        first = {1: 6, 4: 5}.get(page)
        assert row.record_type == ("revisit" if first else "response")
        assert row.refers_to == (f"<urn:page:{first}>" if first else "")
        assert bytes(row.payload) == (b"" if first else payload)
        assert row.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_small_payloads_are_not_revisited(spark):
    folder = fresh_dir(spark, "test-warc")
    pages = spark.createDataFrame([(1, "a", "xy"), (2, "b", "xy"), (3, "c", "long"), (4, "d", "long")], "page_id long, url string, html string")
    warc.write_archives(pages, folder, min_bytes=3)
    types = {r.record_id: r.record_type for r in warc.read_archives(spark, folder).collect()}
    assert types == {"<urn:page:1>": "response", "<urn:page:2>": "response", "<urn:page:3>": "revisit", "<urn:page:4>": "response"}
    empty = fresh_dir(spark, "test-warc")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_leaps_over_false_records_are_followed(spark):
    # True records at 0, 10, 40, 50 and 90; the others lie in payloads.
    chain = [(0, 10), (10, 40), (20, 30), (30, 40), (40, 50), (50, 90), (60, 70), (70, 91), (90, 99)]
    found = warc.true_spans(spark.createDataFrame([("f", a, n) for a, n in chain], "file string, at long, next long")).collect()
    reached = {a for a, _ in chain for s in found if s.start <= a <= s.stop}
    assert reached == {0, 10, 40, 50, 90}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a>Menu</a></ul></nav>
<div class="cookie-notice">We use cookies.</div>%s<div id="comments"><p>Nice post, thanks, really.</p></div>
<aside>More</aside><form><label>Mail</label><input></form><footer>&copy; us</footer></body></html>"""
BODY = "<h1>A  title</h1><p>First &amp; <b>best</b>\n paragraph, with text.<br><p>Second one.</p><script>x='</p>'</script><ul><li>Item</ul>"


def test_main_text(spark):
    expected = "A title\n\nFirst & best paragraph, with text.\n\nSecond one.\n\nItem"
    rows = [(1, PAGE % f"<article>{BODY}</article>"), (2, PAGE % f"<div><div>{BODY}</div></div>"), (3, None), (4, ""), (5, "<p"), (6, "<nav>only</nav>"), (7, "just text")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id int, html string").withColumn("text", F.lit(1)))
    assert {r.page_id: r.text for r in got.collect()} == {1: expected, 2: expected, 3: "", 4: "", 5: "<p", 6: "", 7: "just text"}


def test_article_directly_in_body():
    long = "A paragraph of the article, with some text, that goes on for a while; it ends here. " * 4
    body = f"<h1>Title</h1><p>{long}</p><ul><li>One</li><li>Two</li></ul><h2>More</h2><p>{long}</p><ol><li>Last</li></ol><div>Imprint</div>"
    text = " ".join(long.split())
    assert html_text.main_text(PAGE % body).split("\n\n") == ["Title", text, "One", "Two", "More", text, "Last"]


LONG = "A paragraph of the article, with some text, that goes on for a while; it ends here. " * 4
TEXT = " ".join(LONG.split())


def test_short_blocks_and_telling_wrappers_keep_the_article():
    inner = f"<h1>Title</h1><p>Opening.</p><div><p>{LONG}</p><p>{LONG}</p></div><p>The end.</p>"
    expected = ["Title", "Opening.", TEXT, TEXT, "The end."]
    for page in (f"<article>{inner}</article>", f"<div class='layout has-sidebar'><article>{inner}</article></div>",
                 f"<form id=page><div>{inner}</div></form>", f"<div class='has-sidebar'><div>{inner}</div><div class=sidebar>Links</div></div>"):
        assert html_text.main_text(PAGE % page).split("\n\n") == expected
    # A long thread of comments is no article.
    thread = "<div class='comments'>" + f"<p>{LONG}</p>" * 20 + "</div>"
    assert html_text.main_text(PAGE % f"<div>{inner}</div>{thread}").split("\n\n") == expected


def test_ratios_tell_the_article_from_lists_of_links(monkeypatch):
    links = "<div><ul>" + "".join(f"<li><a>Some other page {i}</a></li>" for i in range(60)) + "</ul></div>"
    page = PAGE % f"<div>{links}<div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div></div>"
    assert html_text.main_text(page).split("\n\n") == ["Title", TEXT, TEXT]
    monkeypatch.setattr(html_text, "_content", lambda blocks: {p for p, _ in blocks})
    assert "Some other page 7" in html_text.main_text(page)
