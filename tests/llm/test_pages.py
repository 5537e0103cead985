"""Main text and archives of pages made up for the tests."""

import base64
import hashlib
import random
from datetime import datetime

from sharewise.llm.captures import capture_history, capture_runs, merge_runs, write_archives
from sharewise.llm.main_text import drop_repeated_runs, extract_main_text, page_blocks
from sharewise.llm.tables import new_folder

PAGE = (
    "<html><head><title>No</title><script>var x = '</p>';</script></head><body><nav><a>Menu</a></nav><div class='top ad'>Buy</div>"
    "<article><h1>Head &amp; line</h1><p>One <b>two\n  three</b><br>four<p>Five<aside>Side</aside><div id=comments>Mine</div>"
    "<form>Mail</form><p> &nbsp; </p></article><footer>End</footer>"
)


def test_blocks():
    assert page_blocks(PAGE) == ["Head & line", "One two three four", "Five"]
    assert page_blocks("<div>Left<div>right</div></div><footer>x</footer>") == ["Left", "right"]
    assert page_blocks(None) == page_blocks("") == []


def test_named_headers_go_and_a_form_around_the_page_stays():
    assert page_blocks("<div class='header'>Site</div><div class='entry-header'>Title</div><p>Text</p>") == ["Title", "Text"]
    assert page_blocks("<body class=header><article class=header><div class=header>Title</div>Text</article>") == ["Title", "Text"]
    wrapped = "<form id=page><nav>Menu</nav><h2>Title</h2><p>Text</p></form><form><label>Your name</label></form>"
    assert page_blocks(wrapped) == ["Title", "Text"]
    assert page_blocks("<form><article>Text<form><p>Reply</p></form></article></form>") == ["Text"]
    assert page_blocks("<p>Text</p><form><p>Name</p></form>") == ["Text"]
    assert page_blocks("<form><p>Name</p></form>") == []


def test_runs_that_a_site_repeats_go_and_others_stay():
    random.seed(2)
    notice = " ".join(f"n{i}" for i in range(20))
    shared = " ".join(f"s{i}" for i in range(40))
    own = [" ".join(random.choices("abcdefgh", k=30)) for _ in range(40)]
    texts = [f"{text}\n{notice if i % 2 else shared if i < 6 else 'x'}\nlast{i}" for i, text in enumerate(own)]
    assert drop_repeated_runs(texts) == [t.replace(f"\n{notice}", "") for t in texts]


def test_an_article_on_many_pages_stays_without_the_notice():
    random.seed(3)
    notice, article = (" ".join(f"{letter}{i}" for i in range(n)) for letter, n in (("n", 20), ("s", 90)))
    own = [" ".join(random.choices("abcdefgh", k=60)) for _ in range(20)]
    texts = [f"{text}\n{notice}" for text in own + [article] * 6 + [f"{article} edited {i}" for i in range(6)]] + [f"{own[0]} quotes {article}"]
    assert drop_repeated_runs(texts) == [text.replace(f"\n{notice}", "") for text in texts]


def test_main_text_of_odd_pages(spark):
    rows = [(1, "http://a.example/x", PAGE), (2, None, None), (2, None, None), (None, "no url", "plain <i>text</i>"), (3, "http://a.example", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((repr((r.page_id, r.url, r.text)) for r in extract_main_text(pages).collect()))
    texts = ["Head & line\nOne two three four\nFive", "", "", "plain text", ""]
    assert got == sorted(repr((i, url, text)) for (i, url, _), text in zip(rows, texts))
    assert extract_main_text(pages.where("false")).count() == 0


def test_merge_of_runs():
    random.seed(4)
    for runs in ([], [[]], [[(1,)]], [sorted((random.randrange(50), i) for _ in range(random.randrange(30))) for i in range(7)]):
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_archives_give_every_capture_back_in_order(spark):
    rows = [(i, f"http://www.s{i % 3}.example/{i % 5}", f"page {i % 17} é") for i in range(40)] + [(90, None, None), (91, "odd url", ""), (None, "http://x.example", "page 1 é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    runs = capture_runs(write_archives(pages, new_folder(spark, "warc"), datetime(2026, 1, 1)))
    got = capture_history(runs).collect()
    first = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first.setdefault(html or "", page_id)
    expected = []
    for page_id, _, html in rows:
        data, of = (html or "").encode(), first[html or ""]
        same = page_id == of
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if same else "revisit", None if same else of))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=repr) == sorted(expected, key=repr)
    keys = [(r.url_key, r.captured_at, -1 if r.page_id is None else r.page_id) for r in got]
    assert keys == sorted(keys)
    assert capture_history(capture_runs(write_archives(pages.where("false"), new_folder(spark, "warc"), datetime(2026, 1, 1)))).count() == 0
