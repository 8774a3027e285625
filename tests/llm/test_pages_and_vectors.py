"""Web pages, archive records and neighbour search, on small inputs made up for the tests."""

import gzip
import itertools
import random
import re
import time
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.extraction import EVIDENCE, extract_articles, fit_weights, main_text, minimum_cut
from tessera.llm.html import text_blocks
from tessera.llm.neighbours import nearest_neighbours
from tessera.llm.warc import derive_records, derived_records, digest, write_warc

PAGE = """<!doctype html><html lang=en><head><title>T</title><style>p{}</style></head><body class="home">
<header><a href="/">Home</a></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for you.</div>
<article><h1>Fish &amp; chips</h1><p>First  paragraph, long enough to look like text.<p>Second <b>one</b><br>goes on.
<div class="ad">Buy this now, it is very cheap.</div><script>var x = "</p>";</script><p>Short.</p>
<section id="comments"><p>I liked this article very much indeed.</p></section></article>
<aside>More to read elsewhere on this site.</aside><form>Your name <input></form><footer>&copy; us</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE).split("\n") == ["Fish & chips", "First paragraph, long enough to look like text.", "Second one goes on.", "Short."]


def test_wrappers_named_after_other_parts_keep_the_article():
    text = "A sentence of the article that goes on for a while. " * 20
    body = f'<header class="entry-header"><h1>The title</h1></header><p>{text}</p>'
    replies = '<div id="comments"><article class="comment"><p>I liked this article very much indeed.</p></article></div>' * 40
    whole = ["The title", text.strip()]
    for page in (f'<div class="layout has-sidebar"><article>{body}</article></div>', f'<main class="no-sidebar">{body}</main>{replies}',
                 f'<article class="post comments-open">{body}</article>{replies}', f'<div class="sidebar widget"><article>{body}</article></div>',
                 f'<main><div class="related-layout"><article class="promo">{body}</article></div>{replies}</main>'):
        assert main_text(page).split("\n") == whole
    assert main_text(f'<div class="page sidebar"><p>{text}</p></div><div class="sidebar"><p>Read more of this elsewhere.</p></div>') == text.strip()


def test_short_items_and_cells_stay_with_the_paragraphs_around_them():
    before, after = "<p>A paragraph of the recipe that is long enough to look like text.</p>", "<p>Another paragraph that tells what to do with all of these.</p>"
    words = "flour sugar cream lemon honey salts".split()
    menu = "<div><ul>" + "".join(f"<li><a href=/{w}>{w}</a>" for w in ("home", "shop", "about")) + "</ul></div>"
    for n in (1, 2, 6, 60):
        items = [words[i % 6] for i in range(n)]
        for part in ("<ul>" + "".join(f"<li>{w}</li>" for w in items) + "</ul>", "<ol>" + "".join(f"<li><p>{w}</p></li>" for w in items) + "</ol>",
                     "<table><tbody>" + "".join(f"<tr><td>{w}</td><td>2</td></tr>" for w in items) + "</tbody></table>"):
            found = main_text(f"{menu}<div>{before}{part}{after}</div>").split("\n")
            assert [w for w in found if w in words] == items and len(found) == 2 + n * (2 if "<td>" in part else 1)


def test_headings_quotations_code_captions_and_links_stay_in_the_text():
    long = "<p>" + "A sentence of the article that goes on for a while. " * 6 + "</p>"
    parts = ["<h2>Title</h2>", "<blockquote>So be it</blockquote>", "<pre>x = 1</pre>", "<figure><img src=a><figcaption>A cat</figcaption></figure>"]
    links = "<ul>" + "".join(f"<li><a href=/{n}>Source {n}</a></li>" for n in range(8)) + "</ul>"
    menu = "<nav><a href=/>Home</a></nav><ul><li><a href=/a>Shop</a><li><a href=/b>About</a></ul>"
    body = "".join(long + part for part in parts) + long
    for around in ("article", "main", "div", "section"):
        found = main_text(f"{menu}<{around}>{body}</{around}><footer>us</footer>").split("\n")
        assert found[1::2] == ["Title", "So be it", "x = 1", "A cat"] and len(found) == 9
    assert main_text(f"{menu}<article>{body}{links}</article>").split("\n")[9:] == [f"Source {n}" for n in range(8)]
    short = "<p>It rains.</p><p>Yes</p><p><a href=/x>more</a></p>" * 10
    assert main_text(f"{menu}<div>{short}</div>").count("It rains.\nYes") == 10


def test_article_of_pages_that_do_not_mark_it(spark, sf):
    """The article element is taken off every other page: these are judged by what the rest show."""
    pages = spark.read.parquet(f"{sf}/pages.parquet").select("page_id", "url", "html")
    whole = {r.page_id: r.text for r in extract_articles(pages).collect()}
    bare = F.when(F.col("page_id") % 2 == 0, F.regexp_replace("html", "(?i)(</?)article", "$1div")).otherwise(F.col("html"))
    found = {r.page_id: r.text for r in extract_articles(pages.withColumn("html", bare)).where("page_id % 2 = 0").collect()}
    assert sum(text == whole[page] for page, text in found.items()) >= 0.98 * len(found)


def test_weights_follow_labelled_blocks():
    rng = np.random.default_rng(1)
    evidence = np.column_stack([np.ones(4_000), rng.normal(size=(4_000, len(EVIDENCE) - 1))])
    labels = evidence[:, 2] + rng.normal(size=4_000) / 4 > 0
    fitted = fit_weights(evidence[:2_000], labels[:2_000])
    assert ((evidence[2_000:] @ fitted > 0) == labels[2_000:]).mean() > 0.85
    assert list(fit_weights(evidence[:0], labels[:0])) == list(fit_weights(evidence, np.ones(4_000, bool))) == list(EVIDENCE.values())


def test_broken_pages_take_linear_time():
    for piece in ("<a ", "<div>text ", "<ul><li>text ", "<script></script", "<!-- ", "</b></p>x", "<ul>"):
        started = time.monotonic()
        main_text(piece * 20_000)
        assert time.monotonic() - started < 10
    assert [b.text for b in text_blocks("<p>One<!-- no > no")] == ["One"] and [b.text for b in text_blocks("<p>One > two<!-- no")] == ["One > two"]


def test_self_closed_drawings_hide_nothing():
    def shown(html):
        return [b.text for b in text_blocks(html)]

    assert shown('<p>One<svg class="icon"/> two<math/> three<p>Four<svg><text>no</text></svg> five') == ["One two three", "Four five"]
    assert shown("<p>One<svg width=5/>no</svg> two") == ["One two"]


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<p", 0), (5, "u", "<nav>x</nav>", 0)], "page_id long, url string, html string, text int")
    found = {r.page_id: r.n_chars for r in extract_articles(pages).collect()}
    assert found == {1: len(main_text(PAGE)), 2: 0, 3: 0, 4: 0, 5: 0}


def test_cut_costs_no_more_than_any_other():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 8)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(labels):
            return sum(max(s, 0) if not x else max(-s, 0) for s, x in zip(scores, labels)) + sum(c for a, b, c in edges if labels[a] != labels[b])

        assert cost(minimum_cut(scores, edges)) <= min(map(cost, itertools.product([False, True], repeat=n))) + 1e-6


def test_outlinks_are_whole_decoded_addresses():
    html = '<a data-href="/no" class=x href="my file.html?a=1&amp;b=2">t</a><A HREF=/plain>u</A><a\nhref=\'/q\'>v</a><abbr href="/no"><a name="x">' + "<a " * 2_000
    response = dict.fromkeys(("target_uri", "date", "payload_digest", "http_headers")) | {"record_id": "<urn:uuid:1>", "payload": html}
    about = derived_records(response)[0]["record"]
    assert re.findall("outlink: (.*)\r\n", about) == ["my file.html?a=1&b=2", "/plain", "/q"]


def test_records_refer_to_their_response(spark, tmp_path):
    rows = [("<urn:uuid:1>", "http://x/", "2026-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s", "sha1:A", PAGE), ("<urn:uuid:2>", None, None, None, None, None)]
    records = derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, payload_digest string, payload string"))
    found = {(r.refers_to, r.warc_type): r for r in records.collect()}
    assert len(found) == 4 and len({r.record_id for r in found.values()}) == 4
    text = found["<urn:uuid:1>", "conversion"]
    head, block = text.record.split("\r\n\r\n", 1)
    assert "WARC-Refers-To: <urn:uuid:1>" in head and f"Content-Length: {len(block.encode())}" in head and text.block_digest == digest(block.encode())
    about = found["<urn:uuid:1>", "metadata"].record
    assert "source-header: Server: s" in about and "outlink: /a\r\n" in about and "title: T\r\n" in about
    assert found["<urn:uuid:2>", "conversion"].content_length == 0
    write_warc(records.coalesce(1), str(tmp_path / "out"))
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "out").glob("part-*"))
    at = 0
    for _ in range(4):  # headers say where each record ends
        end = data.index(b"\r\n\r\n", at) + 4
        size = int(data[at:end].split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert data[end + size:end + size + 4] == b"\r\n\r\n"
        at = end + size + 4
    assert at == len(data)


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16)) * 2
    data = (centres[rng.integers(0, 12, 4000)] + rng.normal(size=(4000, 16))).astype(np.float32)
    data[500:900] = data[500]  # a vector with many copies
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [1.0] * 3), (5400, [None] * 16), (5500, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    exact = data.astype(np.float64)
    for query in range(0, 4000, 100):
        far = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        far[query] = np.inf
        own = found[found.query_id == query]
        assert list(own["rank"]) == list(range(1, 11)) and np.array_equal(own.score, far[own.vec_id])
        hits += len(set(own.vec_id) & set(np.argsort(far, kind="stable")[:10]))
    assert hits >= 0.9 * 400 and found.query_id.nunique() == 40
    assert list(found[found.query_id == 600].vec_id) == list(range(500, 510))


def test_divided_lists_find_the_same_neighbours(spark):
    rng = np.random.default_rng(8)
    data = (rng.normal(size=(60, 16))[rng.integers(0, 60, 20_000)] * 2 + rng.normal(size=(20_000, 16))).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 200 = 0"), max_lists=100, list_vectors=10).toPandas()
    exact, hits = data.astype(np.float64), 0
    for query, own in found.groupby("query_id"):
        far = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        far[query] = np.inf
        assert len(own) == 10 and np.array_equal(own.score, far[own.vec_id])
        hits += len(set(own.vec_id) & set(np.argsort(far, kind="stable")[:10]))
    assert hits >= 0.9 * 1_000 and found.query_id.nunique() == 100


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.rank, r.vec_id) for r in nearest_neighbours(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    none = few.where("vec_id < 0")
    assert nearest_neighbours(none, none).count() == 0
