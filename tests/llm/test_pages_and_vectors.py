"""WARC round trips, main texts of pages and recall of the neighbour search."""

import hashlib
import math
import time

import numpy as np
from pyspark.sql import functions as F

from strata.llm.html_wrappers import blocks, extract, folded, template
from strata.llm.neighbours import CodeIndex, nearest
from strata.llm.warc import _stored, joined_ranges, read_records, write_archives

PAGES = "page_id long, url string, html string"


def test_archives_give_payloads_back(spark, tmp_path):
    large = "<p>é" * 400
    rows = [(1, "http://a/1", large), (2, "http://a/2 x\n", large), (3, None, "small"), (4, "http://b/", "small"), (5, "http://b/5", None), (None, "http://b/6", large)]
    folder = f"file://{tmp_path}/archive"
    index = write_archives(spark.createDataFrame(rows, PAGES), folder)
    found = {r.page_id: r for r in read_records(index, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items() if k} == {1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert found[2].payload.decode() == large and found[1].payload == found[5].payload == b""
    assert found[1].payload_digest == hashlib.sha1(large.encode()).hexdigest()
    assert [r.page_id for r in read_records(index.where("page_id = 3"), folder).collect()] == [3]


def test_archives_of_no_pages_and_of_repeated_rows(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "<p>" * 500)] * 3, PAGES)
    for name, rows, count in (("none", pages.limit(0), 0), ("same", pages, 3)):
        folder = f"file://{tmp_path}/{name}"
        found = read_records(write_archives(rows, folder), folder).collect()
        assert len(found) == count and {r.record_type for r in found} <= {"response"}


def test_folders_on_s3_are_known():
    assert _stored("s3a://bucket/archive?region=eu-west-1")[1] == "bucket/archive"


def test_neighbouring_ranges_are_read_at_once():
    assert list(joined_ranges([(0, 10), (10, 5), (10_000_000, 1)])) == [[(0, 10), (10, 5)], [(10_000_000, 1)]]


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav><div class='cookie-notice'>Agree</div>"
        "<main><article><h1>Head &amp; more</h1><p>One  <b>bo</b>ld<br>line<p>%s</p><aside>Also</aside><form>Mail</form></article></main>"
        "<section id=comments><p>Reader</p></section><div class=sidebar>Side</div><footer>&copy;</footer></body></html>"
    )
    plain = "<body><div class=menu>Menu</div><div class=text><p>Only %s &lt;tag&gt;</p><p>here it is told at length</p></div><script>var a='<p>'</script></body>"
    rows = [(1, "http://a.example/1", page % "Two"), (2, "http://a.example/2", page % "<ul><li>x<li>y</ul>"), (3, "http://b.example/", plain % 1), (4, None, None), (None, "http://b.example/", plain % 2)]
    found = {r.page_id: (r.text, r.n_chars) for r in extract(spark.createDataFrame(rows, PAGES)).collect()}
    texts = {1: "Head & more One bold line Two", 2: "Head & more One bold line x y", 3: "Only 1 <tag> here it is told at length", 4: "", None: "Only 2 <tag> here it is told at length"}
    assert found == {k: (t, len(t)) for k, t in texts.items()}


def test_templates_and_names_of_pages(spark):
    """Made-up pages: each article repeats a notice in a plainly named box, and names tell of the page's state."""
    notice = "<div class=box><p>Read this on our app</p></div>"
    page = '<body class="single has-sidebar"><article class="post comments-open"><p>Story %s</p>' + notice + "<p>End %s</p></article><div class='site-footer'>Imprint</div></body>"
    rows = [(i, "http://a.example/x", page % (i, i)) for i in range(4)] + [(9, "http://a.example/none", None), (3, "http://a.example/x", page % (3, 3))]
    copies = [(20 + i, "http://copies.example/", f"<p>Same text</p><script>{i}</script>") for i in range(5)]
    single = [(30, "http://one.example/", page % ("x", "y"))]
    frame = spark.createDataFrame(rows + copies + single, PAGES).repartition(6)
    found = sorted((r.page_id, r.text) for r in extract(frame).collect())
    want = [(i, f"Story {i} End {i}") for i in (0, 1, 2, 3, 3)] + [(9, "")] + [(20 + i, "Same text") for i in range(5)] + [(30, "Story x Read this on our app End y")]
    assert found == want
    assert extract(frame.limit(0)).count() == 0


def test_broken_pages_take_linear_time():
    size, start = 1 << 20, time.monotonic()
    for part in ("<a ", "<div>", "<a '", '<a "', "<!x ", "<script ", "</p", "<div class='a", "&amp"):
        list(blocks(part * (size // len(part))))
    assert time.monotonic() - start < 60


def test_repeats_become_groups():
    assert folded(list("abababc")) == [["+", ["a", "b"]], "c"]
    assert template("<ul><li>a<li>b<li>c</ul>") == template("<ul><li>x<li>y</ul>")


def test_index_finds_all_codes_within_the_radius():
    codes = np.random.default_rng(0).random((500, 32)) > 0.5
    index = CodeIndex(codes, 4)
    for radius in (0, 5, 11, 32):
        assert index.within(codes[7], radius).tolist() == np.flatnonzero((codes != codes[7]).sum(axis=1) <= radius).tolist()


def test_neighbours_with_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(400)]
    rows[3] = (3, rows[50][1])
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [math.nan] * 16), (1150, [1.0]), (None, rows[0][1]), (1200, [None] * 16), rows[9]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()
    table = np.array([v for _, v in rows])
    table /= np.linalg.norm(table, axis=1)[:, None]
    want = {(q, int(i)) for q in range(0, 400, 50) for i in np.argsort(-(table @ table[q]), kind="stable") if i != q and (table @ table[q] > np.sort(table @ table[q])[-7]).nonzero()[0].tolist().count(i)}
    got = {(r.query_id, r.vec_id) for r in found}
    assert len(found) == 40 and len(got & want) >= 0.9 * len(want)
    assert [r.vec_id for r in found if r.query_id == 50 and r["rank"] == 1] == [3]
    assert nearest(vectors.limit(0), vectors).count() == 0


def test_neighbours_are_complete_beside_copies(spark):
    """Made-up vectors: a table that begins with copies, and one vector far from all others."""
    rng = np.random.default_rng(2)
    table = np.concatenate([np.tile(rng.normal(size=32), (250, 1)), rng.normal(size=(500, 32)) + 1])
    table[-1] = -5
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    wanted = [0, *range(250, 750, 20), 749]
    found = nearest(vectors, vectors.where(F.col("vec_id").isin(wanted))).collect()
    unit = table / np.linalg.norm(table, axis=1)[:, None]
    score = np.round(unit @ unit.T, 9)
    np.fill_diagonal(score, -2)
    want = {(q, n, int(i)) for q in wanted for n, i in enumerate(np.argsort(-score[q], kind="stable")[:5], 1)}
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == want


def test_neighbours_in_clusters_and_several_blocks(spark):
    """Made-up vectors: tight clusters of uneven size in more dimensions than a code has bits."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 70)) * 3
    table = centres[np.minimum(rng.geometric(0.3, 3000), 12) - 1] + rng.normal(size=(3000, 70))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), sample_rows=500, block_rows=300).collect()
    unit = table / np.linalg.norm(table, axis=1)[:, None]
    score = unit @ unit.T
    np.fill_diagonal(score, -2)
    want = {(q, n, int(i)) for q in range(0, 3000, 50) for n, i in enumerate(np.argsort(-score[q])[:5], 1)}
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == want
    assert all(abs(r.score - score[r.query_id, r.vec_id]) < 1e-12 for r in found)
