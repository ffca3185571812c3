"""Web page operators and learned models, on small pages and documents made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from pathlib import Path

import pytest

from linewise.llm.html_text import extract_pages, extract_text
from linewise.llm.labelled import HoldOut
from linewise.llm.quality import fit_quality, score_quality
from linewise.llm.queries import TOXICITY_HELD_OUT, page_archive
from linewise.llm.toxicity import score_toxicity
from linewise.llm.url_filter import UrlRule, judge_urls
from linewise.llm.warc import archive_pages, chunked, parse_records, read_archives, unchunked, write_archives
from linewise.sources.tables import read_table

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/a">Home</a><li>News</ul></nav><div class="ad">Buy this, now.</div>
<article><h1>A &amp; B</h1><p>First, a <b>long</b> sentence with &eacute;nough text, and marks.<br>Same block.
<p>Second paragraph, which is also rather long, and ends here.<ul><li>short<li>item</ul></article>
<aside>Related: other, things.</aside><section id="comments"><p>Nice article, thanks, I liked it, really.</p></section>
<form><p>Subscribe, please, to our letter, today.</p></form><footer>&copy; someone, somewhere, 2020.</footer>"""
TEXT = ("A & B\nFirst, a long sentence with énough text, and marks. Same block.\n"
        "Second paragraph, which is also rather long, and ends here.\nshort\nitem")


@pytest.fixture
def pages(spark):
    rows = [(0, "http://a.example/x", PAGE), (1, None, None), (2, "no scheme", ""), (3, "http://b.example/ü y", PAGE),
            (4, "http://c.example", "é" * 999 + "WARC/1.1\r\n\r\n"), (None, "http://d.example/", "<p>x")]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_main_text(pages):
    assert extract_text(PAGE) == TEXT
    found = {r.page_id: (r.text, r.n_chars) for r in extract_pages(pages).collect()}
    assert found[0] == found[3] == (TEXT, len(TEXT)) and found[1] == found[2] == ("", 0)


@pytest.mark.parametrize("name", [
    "widget Blog", "elementor-widget elementor-widget-text-editor", "content with-sidebar", "post no-comments"])
def test_article_in_a_container_named_after_something_else(name):
    start, end = PAGE.split("<article>")[0], PAGE.split("</article>")[1]
    article = PAGE[len(start) + len("<article>"):-len(end) - len("</article>")]
    page = f'{start}<div class="{name}">{article}</div><div class="menu"><a href="/b">More</a></div>{end}'
    assert extract_text(page) == TEXT


def test_article_in_several_named_containers():
    parts = [f"Part {i} of a made-up article, with enough text, and marks." for i in range(3)]
    page = "".join(f'<div class="elementor-widget e{i}x{i}"><p>{part}</div>' for i, part in enumerate(parts))
    assert extract_text(f'<body><div class="elementor-widget-nav-menu">Home</div>{page}') == "\n".join(parts)


@pytest.mark.parametrize("start", ["<html><body>", ""])
def test_short_blocks_of_an_article_without_a_container(start):
    blocks = [("A, b. " * 50).strip()] * 3
    items = [f"made-up list item {i}" for i in range(4)]
    page = "".join(f"<p>{x}</p>" for x in blocks) + "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
    page = f'{start}<nav>Home</nav><div class="ad">Buy this.</div>{page}<footer>2020</footer>'
    assert extract_text(page) == "\n".join(blocks + items)


def test_long_comments_do_not_displace_a_short_article():
    comments = "<p>" + "I see, thanks, but no, not at all, never. " * 50
    page = f'<body><div><p>A short article, made up for this test, is all there is.</div><div class="comments">{comments}</div>'
    assert extract_text(page).startswith("A short article")


PARAGRAPH = "This paragraph, made up for the test, is long enough. It has marks, and more of them; so it counts."


@pytest.mark.parametrize("page", [
    "<body><form id=all><nav>Home</nav><div id=c>{}</div></form></body>",
    "<body><header><nav>Home</nav><div id=c>{}</div></body>",
    "<body><header>Site, and its motto.</header><article>{}</article><form><p>Your comment, please.</p></form></body>",
])
def test_forms_and_headers_around_an_article(page):
    assert extract_text(page.format(f"<p>{PARAGRAPH}</p>" * 4)) == "\n".join([PARAGRAPH] * 4)


def test_short_parts_in_containers_of_their_own():
    text = f"<p>{PARAGRAPH}</p>" * 4
    page = (f'<div class="page"><div class="lead">Short lead</div><div class="photo">A caption</div>'
            f'<div class="text">{text}</div><section class="end"><p>The end.</p></section></div><form>Mail</form>')
    assert extract_text(f"<body>{page}</body>") == "\n".join(["Short lead", "A caption", *[PARAGRAPH] * 4, "The end."])


def test_long_clean_texts_are_not_toxic(spark, sf01):
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    marked = docs.join(labels, "doc_id").select("doc_id", "text", "toxic").orderBy("doc_id").toPandas()
    clean = "\n".join(marked.text[marked.toxic == 0].fillna("")[:400])
    # An insult made up for the test, of words that the labelled documents call toxic.
    rows = [(-1, clean), (-2, clean + "\nyou pathetic worthless idiot, disgusting trash, stupid moron"), (-3, " \n")]
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: r for r in score_toxicity(more, labels, TOXICITY_HELD_OUT).where("doc_id < 0").collect()}
    assert (found[-1].predicted, found[-2].predicted, found[-3].score) == (0, 1, 0.0)
    assert len(found[-2].offending) >= 1


def test_archives_give_back_every_page(spark, pages, scratch):
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    for row in archive_pages(pages, segment=300, chunk=70, records_per_file=3).collect():
        first = {3: 0, 2: 1}.get(row.page_id)
        assert row.payload_bytes == len(html[row.page_id])
        assert row.payload_digest == b32encode(hashlib.sha1(html[row.page_id]).digest()).decode()
        assert (row.record_type, row.refers_to) == ("response" if first is None else "revisit", first)
    write_archives(pages, f"{scratch}/warc", segment=300)
    back = {r.page: r.payload for r in read_archives(spark, f"{scratch}/warc").where("record_type = 'response'").collect()}
    assert back["4"] == html[4] and len(back) == 4
    assert archive_pages(pages.where("false")).count() == 0


def test_archives_keep_urls_and_ids_as_they_are(spark, scratch):
    urls = ["http://x/a%20b?c=%2F", "http://x/a b?c=é", "http://x/%", "", None, "not a url\r\n-", "http://x/a-b"]
    rows = [(key, url, text) for url in urls for key, text in ((f"{url}-short", "x"), (f"{url}-long", f"{url}" * 900))]
    rows += [("-", "http://x/", "dash"), ("%2D", "http://x/", "escaped")]
    write_archives(spark.createDataFrame(rows, "page_id string, url string, html string"), scratch + "/warc", segment=500)
    found = {r.page: r.url for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert found == {key: url or None for key, url, _ in rows}


def test_ordinary_pages_are_split_and_joined(spark, sf001, scratch):
    found = page_archive(spark, sf001, f"{scratch}/warc")
    kinds = [kind for file in Path(scratch, "warc").glob("*.gz") for kind, _, _ in parse_records(gzip.decompress(file.read_bytes()))]
    pages = {r.page_id: len((r.html or "").encode()) for r in read_table(spark, sf001, "pages").collect()}
    assert kinds.count("continuation") > 0
    assert {r.page_id: r.payload_bytes for r in found.collect()} == pages


def test_chunks():
    assert unchunked(chunked(b"abcdefg", 3)) == b"abcdefg" and unchunked(chunked(b"", 3)) == b""
    with pytest.raises(ValueError):
        unchunked(chunked(b"abcdefg", 3)[:-9])


def test_longest_url_rule_decides(spark):
    rules = [UrlRule("allow", "com", "/"), UrlRule("block", "bad.com", "/en/"), UrlRule("allow", "www.bad.com", "/en/")]
    urls = ["http://X.BAD.com/en/1", "http://www.bad.com/en/1", "http://bad.com/fr/", "http://notbad.com/en/", None, "bad.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r.host, r.rule, r.verdict) for r in judge_urls(pages, rules, trees=2).orderBy("page_id").collect()]
    assert found[:4] == [("x.bad.com", "bad.com/en/", "block"), ("www.bad.com", "www.bad.com/en/", "allow"),
                         ("bad.com", "com/", "allow"), ("notbad.com", "com/", "allow")]
    assert found[4][:2] == found[5][:2] == ("", None)


def test_hosts_outside_the_training_sample_count(spark):
    rules = [UrlRule("block", "bad", "/x/"), UrlRule("allow", "dab", "/x/")]
    urls = [f"http://h{i}.{end}/{path}" for i in range(100, 300) for end in ("bad", "dab") for path in ("x/1", "x/2", "x/3", "y/1")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, rules, most_examples=60, trees=2).where("rule IS NULL").collect()
    assert len(found) == 400 and all((r.verdict == "block") == r.host.endswith(".bad") for r in found)


def test_models_tell_held_out_documents_apart(spark):
    plain = "the river runs past old houses and green fields where people walk. they talk of rain and bread."
    rows = [(i, f"{plain} number {i % 7} is here. " + ("you are an idiot. " if i % 3 == 0 else "") +
             ("BUY | NOW | !!! " * 9 if i % 4 == 1 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 1), int(i % 3 == 0)) for i in range(400)] + [(None, 1, 1), (5, None, None)],
                                   "doc_id long, quality int, toxic int")
    held_out = HoldOut(4, 2)
    toxic = score_toxicity(docs, labels, held_out).collect()
    judged = [r for r in toxic if r.held_out and r.doc_id != 400]
    assert len(judged) > 50 and all(r.predicted == (r.doc_id % 3 == 0) for r in judged)
    assert all("idiot" in rows[r.doc_id][1][o.start:o.end] for r in judged for o in r.offending)
    good = score_quality(docs, fit_quality(docs, labels, held_out)).collect()
    assert len(good) == 402 and all(r.predicted == (r.doc_id % 4 != 1) for r in good if r.doc_id not in (None, 400))
