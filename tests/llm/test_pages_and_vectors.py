"""Page texts, web archives, URL filters and vector search on small made-up rows."""

import base64
import gzip
import hashlib

import numpy as np

from spokehouse.llm import extraction, top_k, url_filters, warc


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href=x>Menu</a></ul></nav>
    <div class="ad">Buy</div><article><h1>A &amp;  B</h1><p>First<br>line of the text, which is long enough.<p>No.<script>x("</p>")</script>
    <div class="comments"><p>I disagree with every single word of this long article.</div></article><aside>More</aside><footer>(c)</footer>"""
    assert extraction.main_text(page) == "A & B\n\nFirst line of the text, which is long enough.\n\nNo."
    assert [extraction.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


def test_main_text_spans_the_boxes_of_an_article():
    part = "<p>A long paragraph with some running text in it, and a second sentence.</p>" * 3
    page = f"<body><div id=top><a href=x>One</a> <a href=y>Two</a></div><div id=content><div><h2>I</h2>{part}</div><div><h2>II</h2>{part}</div><div>{part}</div></div></body>"
    text = extraction.main_text(page)
    assert text.count("A long paragraph") == 9 and text.startswith("I\n\n") and "Two" not in text


def test_main_text_keeps_the_short_box_beside_a_long_one():
    part = "<p>A long paragraph with some running text in it, and a second sentence.</p>"
    menu = "<div id=top><a href=x>One</a> <a href=y>Two</a></div>"
    for page in (
        f"<body>{menu}<div id=content><div>{part * 40}</div><div>{part}<p>The end.</p></div></div></body>",
        f"<body>{menu}<div><article>{part * 40}</article><article>{part}<p>The end.</p></article></div></body>",
        f"<body>{menu}<div id=content><div><p>{'Very long. ' * 500}</p></div><div>{part}<p>The end.</p></div></div></body>",
    ):
        text = extraction.main_text(page)
        assert text.endswith("second sentence.\n\nThe end.") and "Two" not in text


def test_names_exclude_neither_articles_nor_the_boxes_around_them():
    part = "<p>A long paragraph with some running text in it, and a second sentence.</p>" * 3
    menu = "<div class=menu>Some words of a menu, which are long enough to be a sentence.</div>"
    for page in (
        f'<main class="content has-sidebar">{part}</main>',
        f'<article class="post no-comments">{part}</article>',
        f'<article class="related">{part}</article>',
        f'<div class="social"><div id="search"><article>{part}</article></div></div>',
        f'<div id="search-results">{part}</div>',
    ):
        text = extraction.main_text(f"<body>{menu}{page}</body>")
        assert text.count("A long paragraph") == 3 and "menu" not in text


def test_pages_without_optional_ends_and_in_forms():
    part = "<p>A long paragraph with some running text in it, and a second sentence.</p>" * 3
    inner = f"<article>{part}</article>"
    for page in (
        f"<html><head><title>T</title><meta charset=utf-8><body>{inner}",
        f"<head><title>T</title>{inner}",
        f"<body><form action=x>{inner}<input name=q><button>Go</button></form>",
        f"<body><form action=x><div>{part}</div><select><option>One</select></form></body>",
    ):
        text = extraction.main_text(page)
        assert text.count("A long paragraph") == 3 and not {"T", "Go", "One"} & set(text.split())


def test_comments_and_notices_under_longer_names_are_left_out():
    part = "<p>A long paragraph with some running text in it, and a second sentence.</p>" * 3
    other = "<p>Words of somebody else, which are also long enough to be a sentence.</p>" * 2
    for name in ("comment-section", "comment-list", "cookie-consent", "user-comments", "newsletter_signup"):
        for page in (f"<article>{part}<div class='{name}'>{other}</div></article>", f"<div id=text>{part}</div><div class='{name}'>{other}</div>"):
            text = extraction.main_text(f"<body>{page}</body>")
            assert text.count("A long paragraph") == 3 and "somebody" not in text, (name, page)


def test_archived_pages_come_back(spark, scratch_dir):
    html = ["<p>é\r\n\r\nWARC/1.1\r\n", "same", None, "same", "", "same"]
    pages = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rows = {r["response"]["url"]: r["response"] for r in warc.archived(pages, scratch_dir).collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        data, r = (text or "").encode(), rows[f"http://x/{i}"]
        assert r["payload_bytes"] == len(data)
        assert r["digest"] == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r["type"] == ("revisit" if i in (3, 4, 5) else "response")
        if r["type"] == "response":
            assert bytes(r["payload"]) == data


def test_a_damaged_payload_is_measured_as_it_is_read(spark, scratch_dir):
    # The record is made up for the test: its headers speak of a longer payload with another digest.
    block = b"HTTP/1.1 200 OK\r\nContent-Length: 400\r\n\r\nhalf a pa"
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Type: application/http\r\nWARC-Payload-Digest: sha1:AAAA\r\nContent-Length: {len(block)}\r\n\r\n"
    with gzip.open(f"{scratch_dir}/a.warc.gz", "wb") as f:
        f.write(head.encode() + block + b"\r\n\r\n")
    (row,) = warc.read(spark, scratch_dir).collect()
    assert row["response"]["payload_bytes"] == 9
    assert row["response"]["digest"] == "sha1:" + base64.b32encode(hashlib.sha1(b"half a pa").digest()).decode()


def test_captures_are_judged_by_the_entries_of_their_day(spark):
    events = [("a", "example.com", "add", 1), ("a", "example.com", "add", 15), ("a", "example.com", "remove", 31), ("b", "x.example.com/p/q", "add", 10), ("b", None, "add", 1)]
    urls = [("http://X.example.com:80/p/q/r?x=1", 20, ["a", "b"]), ("http://x.example.com/p/q", 31, ["b"]), ("http://example.com", 31, []), ("http://notexample.com/", 20, []), (None, 20, []), ("http://example.com", None, []), ("nonsense", 1, [])]
    captures = spark.createDataFrame([(i, u, t, "old") for i, (u, t, _) in enumerate(urls)], "id int, url string, fetched_at int, pattern string")
    found = url_filters.judge(captures, spark.createDataFrame(events, "list string, pattern string, action string, at int"))
    assert {r["id"]: r["lists"] for r in found.collect()} == {i: lists for i, (_, _, lists) in enumerate(urls)}


def test_entries_match_paths_of_any_length(spark):
    path = "example.com/" + "/".join(map(str, range(150)))
    captures = spark.createDataFrame([(f"http://{path}/x", 2)], "url string, fetched_at int")
    events = spark.createDataFrame([("a", path, "add", 1)], "list string, pattern string, action string, at int")
    assert url_filters.judge(captures, events).first()["pattern"] == path


def test_search_finds_what_all_scores_show(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 8)))] + [(3000, None), (3001, [1.0, None]), (3002, [float("nan")] * 8), (7, [0.5] * 8)]
    rows += [(4000 + i, [0.25] * 8) for i in range(50)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    sound = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    want = set()
    for n, (i, q) in enumerate(sound):
        if i % 500 == 0:
            best = sorted((-int(q @ v), j) for m, (j, v) in enumerate(sound) if m != n)[:10]
            want |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)}
    assert {tuple(r) for r in top_k.search(vectors, "vec_id % 500 = 0").collect()} == want
    assert top_k.search(vectors.limit(0), "vec_id = 1").count() == 0
