"""Page texts, archives and vector groups over small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import time

import numpy as np
import pytest

from tallyframe.llm import arc, extraction, vector_graph
from tallyframe.session import scratch_dir


def texts(page: str) -> list[str]:
    return [b.text for b in extraction.page_blocks(page)]


def test_markup_tells_the_article():
    page = """<!DOCTYPE html><title>t</title><body><header><h1>Site</h1></header><nav><li>Home<!-- > --></nav>
      <div id="sidebar">side</div><main><header class="entry-header"><h1>A &amp; B</h1></header><script>"</p>"</script>
      <p>One<b>two</b>&nbsp; three<br>four<p>a &lt;b&gt; c < d<ul><li>x<li>y</ul><span class="ad">buy</span>
      <div class="comments"><p>No</div><form>f</form><p class=notice>n</p>tail</main><footer>z"""
    assert texts(page) == ["A & B", "Onetwo three four", "a <b> c < d", "x", "y", "tail"]
    assert texts("") == [] and texts("just text") == ["just text"]
    assert texts("<nav>menu<article>story") == ["story"]


@pytest.mark.parametrize(
    ("page", "kept"),
    [
        ('<article class="post no-sidebar"><p>Story</p></article>', True),
        ('<div class="site-content has-sidebar"><p>Story</p></div>', True),
        ('<main class="social-science"><p>Story</p></main>', True),
        ('<article class="comment"><p>Story</p></article>', False),
        ('<div class="sidebar"><p>Story</p></div>', False),
        ("<article hidden><p>Story</p></article>", False),
    ],
)
def test_names_of_articles(page, kept):
    assert [b.text for b in extraction.page_blocks(page)] == (["Story"] if kept else [])


def test_pages_that_repeat_in_full_are_returned_once_each(spark):
    # Made-up archive: four equal pages, two of them the same record twice.
    records = []
    for key in (1, 2, 3, 3):
        body = f"HTTP/1.1 200 OK\r\nX-Key: {key}\r\nContent-Length: 1500\r\n\r\n".encode() + b"x" * 1500
        records.append(b"http://a.example/ 192.0.2.1 20260302120000 text/html %d\n" % len(body) + body + b"\n")
    about = b"1 0 archive\nURL IP-address Archive-date Content-type Archive-length\n"
    head = b"filedesc://a.arc 0.0.0.0 20260302000000 text/plain %d\n" % len(about) + about + b"\n"
    out = scratch_dir(spark, "test_repeated_pages")
    arc.convert_archives(spark.createDataFrame([(bytearray(head + b"".join(records)),)], "content binary"), out, "X-Key")
    found = sorted((r.key, r.kind, r.refers_to) for r in arc.archive_index(spark, out, "X-Key").collect())
    assert found == [(1, "revisit", 3), (2, "revisit", 3), (3, "response", None), (3, "response", None)]


def test_site_template_goes_and_articles_stay(spark):
    page = "<div><p>Story {0} of many words that no other page has, told at length {0}</p><section>Made with care</section></div>"
    rows = [(i, "http://a.example/x", page.format(i), "q") for i in range(30)]
    rows += [(i, "http://b.example/", page.format(0), "q") for i in range(30, 60)] + [(60, None, None, "q"), (61, "x", "<p>y", "q")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in extraction.extract_text(pages).collect()}
    assert got[3] == "Story 3 of many words that no other page has, told at length 3"
    assert got[33].endswith("\n\nMade with care")  # equal pages say nothing about a template
    assert got[60] == "" and got[61] == "y" and len(got) == 62
    assert extraction.extract_text(pages.limit(0)).count() == 0


def arc_file(version: int, records: list[tuple[str, bytes]]) -> bytes:
    about = f"{version} 0 test\n{' '.join(arc.FIELDS[version])}\n".encode()
    rest = " 200 - - 0 t.arc" if version == 2 else ""
    out = f"filedesc://t.arc 0.0.0.0 20260302000000 text/plain{rest} {len(about)}\n".encode() + about + b"\n"
    for url, content in records:
        out += f"{url} 192.0.2.1 20260302112233 text/html{rest} {len(content)}\n".encode() + content + b"\n"
    return out


def response(key: int, body: bytes) -> bytes:
    return f"HTTP/1.1 200 OK\r\nX-Key: {key}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body


def test_archives_convert_and_read_back(spark):
    long, other = b"\xff\r\n\r\nWARC/1.1 " * 200, b"second" * 300
    files = [
        arc_file(1, [("http://a.example/a b", response(1, long)), ("dns:a.example", b"192.0.2.1"), ("http://a.example/", response(5, b"short"))]),
        gzip.compress(arc_file(2, [("http://b.example/", response(9, long)), ("http://b.example/2", response(4, other)), ("http://b.example/3", response(6, b"short"))])),
        b"",
    ]
    out = scratch_dir(spark, "test-warc")
    arc.convert_archives(spark.createDataFrame([(f,) for f in files], "content binary"), out, "X-Key")
    rows = {r.key: r for r in arc.archive_index(spark, out, "X-Key").collect()}
    want = {1: (long, "revisit", 9), 9: (long, "response", None), 4: (other, "response", None), 5: (b"short", "response", None), 6: (b"short", "response", None), None: (b"192.0.2.1", "resource", None)}
    assert {k: (r.n_bytes, r.digest, r.kind, r.refers_to) for k, r in rows.items()} == {k: (len(b), hashlib.sha1(b).hexdigest(), kind, to) for k, (b, kind, to) in want.items()}
    first = arc.read_warc(spark, out, "X-Key").where("key = 1").first()
    assert (first.uri, first.date) == ("http://a.example/a b", "2026-03-02T11:22:33Z")


def test_broken_archives_are_named():
    good = arc_file(1, [("http://a.example/", b"12345")])
    with pytest.raises(ValueError, match="declares 5 bytes"):
        list(arc.parse_arc(good[:-3]))
    with pytest.raises(ValueError, match="no ARC header line"):
        list(arc.parse_arc(good + b"stray\n"))
    assert base64.b32encode(hashlib.sha1(b"").digest())  # the digest form that archives use


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 100)
    monkeypatch.setattr(vector_graph, "LARGEST", 120)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(500, 16))
    near = base[:60].repeat(3, axis=0) + rng.normal(size=(180, 16)) * 0.1
    hot = base[70] + rng.normal(size=(150, 16)) * 0.02
    vectors = [*np.concatenate([base, near, hot, base[:5]]).tolist(), None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    labels = [int(x) for x in rng.integers(0, 2, len(vectors))]
    labels[3] = None
    table = spark.createDataFrame([(i, v, x, "q") for i, (v, x) in enumerate(zip(vectors, labels, strict=True))], "vec_id long, embedding array<double>, label int, part string")
    found = vector_graph.similar_vectors(table).cache()
    got = {r.vec_id: r for r in found.collect()}
    x = np.array(vectors[: len(base) + 335])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([-1 if v is None else v for v in labels[: len(x)]])
    true = (x @ x.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(true, False)
    counts = np.array([got[i].n_links for i in range(len(x))])
    assert len(got) == len(vectors) and (counts <= true.sum(axis=1)).all() and counts.sum() >= 0.95 * true.sum()
    assert vector_graph.audit_recall(table, found, queries=100) >= 0.9
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(x), len(vectors)))
    assert vector_graph.similar_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ("<p>The <a class='share-price'>ABC</a> rose <a class='share'>Share</a><a class='skip-link'>Skip</a>", "The ABC rose"),
        ("<p>a < b and 3 <4", "a < b and 3 <4"),
        ("<p>text<a href='x", "text"),
        ("<p>text<!-- never closed", "text"),
    ],
)
def test_words_in_sentences_stay_and_cut_tags_go(page, want):
    assert "\n\n".join(b.text for b in extraction.page_blocks(page)) == want


@pytest.mark.parametrize("unit", ["<a", '<a ">"', "<b>", "<div>", "<i><b></u>"])
def test_a_page_of_open_tags_is_read_in_time(unit):
    start = time.process_time()
    assert extraction.page_blocks(unit * (1_000_000 // len(unit)) + "<p>end</p>")[-1].text.endswith("end")
    assert time.process_time() - start < 20  # for a megabyte; a quadratic search takes hours
