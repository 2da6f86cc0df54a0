"""Page text, archive fixity and nearest neighbours on small rows."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from spillway.llm import curves, fixity, templates


def page(body, host="a.example", number=0):
    return (number, f"https://{host}/{number}", body)


PAGE_SCHEMA = "page_id long, url string, html string"


def main_text(html):
    return " ".join(templates.Page(html).blocks)


def test_declared_furniture_and_markup_are_left_out():
    html = """<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var t="</p>"</script></head><body>
    <header>Site</header><nav><ul><li><a href=x>Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
    <main><header><h1>T&eacute;l &amp;amp;</h1></header><p>one <b>tw</b>o<br>three<!-- no --><p title="a > b">four
    five<ul><li>six<li>seven</ul><form>Name <input></form><section class="comments"><p>Nice!</section></main>
    <aside>Related</aside><footer>&copy; 2020</footer>"""
    assert main_text(html) == "Tél &amp; one two three four five six seven"


@pytest.mark.parametrize("raw", [
    "<script>for(i=0;i<n;i++)f(i)</script>", "<SCRIPT>if (a<b) t = '<!--'</Script >", "<style>/* <b */</style>",
    "<title>a <b</title>", "<svg><!-- </svg> --><text>x</text></svg>", "<script>t = '</scripts>'; a<b</script\n>"])
def test_text_goes_on_behind_the_end_of_a_script(raw):
    assert main_text(f"<p>one{raw}<p>two</p><script>0</script><p>three") == "one two three"
    assert main_text(f"<p>one{raw[:-10]}") == "one"


@pytest.mark.parametrize("html", [
    "<html class=no-search><body class='has-sidebar'><div class='sidebar'>x</div><article>one<p>two</article>",
    "<div class='content with-sidebar'><div class=sidebar>x</div><article>one<p>two</article></div>",
    "<div class='content with-sidebar'><div class=sidebar>x</div>one<p>two</div>",
    "<body><div class='sidebar-layout'>x<div id=search-page><main class='menu'>one<p>two</main></div></div>",
    "<main><div class='widget'><article class='post category-social'>one<p>two</article></div></main>",
    "<article><h2 id='related-work'>one</h2><p id='search'>two<div id='comments'>x</div></article>",
    "<article>one<p>two<div class=comments><article>x</article></div></article>",
    "<article>one<p>two</article><div id=comments><article class='comment-body'>x</article></div>"])
def test_names_do_not_delete_what_holds_the_article(html):
    assert main_text(html) == "one two"


@pytest.mark.parametrize("html", [
    "<article><div class='elementor-widget'><p>one</p></div><p>two</article>",
    "<div class='elementor-widget-container'><p>one</p></div><div id=social-history>two</div><div class='ad-300x250'>x</div>",
    "<p title=Bob's>one</p><p class=it's>two</p>", '<p title = "a > b" x=y"z>one<p data-x=\'>\'>two</p>', "<!-->one<!--->two<!-- x --!>",
    "one</ x>two", "<p class='a' class='ad'>one<p>two"])
def test_odd_markup_keeps_the_text(html):
    assert main_text(html) == "one two" or main_text(html) == "onetwo"


@pytest.mark.parametrize("piece", ["1 <a 2 ", "<p title=\"x' ", "<p a='", "<!-- ", "<a href=\"x\"", "<div>", "<svg>", "</p x=", "<b =\"", "<x>", "<x></y>", "<td><x></td>", "<li><div><x><p>"])
def test_unclosed_markup_takes_linear_time(piece):
    start = time.perf_counter()
    templates.Page(piece * (1_000_000 // len(piece)) + "it's")
    assert time.perf_counter() - start < 5


def test_recurring_link_boxes_leave_articles_and_recurring_prose_stays(spark):
    body = ("<article><p>Story {i}</p><div><a href=/a>Mail</a> <a href=/b>Print</a></div><div><p>The same long warning</p></div>"
            "<ul><li><a href=/{i}>Source {i}</a></ul></article>")
    pages = [page(body.format(i=i), number=i) for i in range(12)]
    found = {r.page_id: r.text for r in templates.extract_pages(spark.createDataFrame(pages, PAGE_SCHEMA)).collect()}
    assert found == {i: f"Story {i} The same long warning Source {i}" for i in range(12)}


@pytest.mark.parametrize("shared", [templates.SHARED_BYTES, 0])
def test_repeated_subtrees_go_and_single_ones_stay(spark, shared):
    bodies = [f"<div><span>Acme Inc.</span></div><div>Story number {i} <i>here</i></div><div>All rights reserved</div>" for i in range(8)]
    pages = [page(b, number=i) for i, b in enumerate(bodies)]
    pages += [page(bodies[0], host="b.example", number=20), page(None, number=21), page("", number=22), (23, None, "plain <p>text")]
    df = spark.createDataFrame([(*p, "x") for p in pages], f"{PAGE_SCHEMA}, template string")
    found = {r.page_id: r.text for r in templates.extract_pages(df, shared_bytes=shared).collect()}
    assert [found[i] for i in range(8)] == [f"Story number {i} here" for i in range(8)]
    assert found[20] == "Acme Inc. Story number 0 here All rights reserved"
    assert (found[21], found[22], found[23]) == ("", "", "plain text")
    assert templates.extract_pages(df.limit(0)).collect() == []


def test_a_marked_article_is_kept_although_it_recurs(spark):
    same = "<nav>Home</nav><article><p>The same story</article>"
    df = spark.createDataFrame([page(same, number=i) for i in range(9)], PAGE_SCHEMA)
    assert {r.text for r in templates.extract_pages(df).collect()} == {"The same story"}


def test_copies_of_an_unmarked_page_keep_their_text(spark):
    body = "<div>Acme Inc.</div><div>Story {} <i>here</i></div>"
    pages = [page(f"{body.format(0)}<div class=ad>Offer {i}</div>", number=i) for i in range(90)]
    pages += [page(body.format(i), number=100 + i) for i in range(1, 7)]
    found = {r.page_id: r.text for r in templates.extract_pages(spark.createDataFrame(pages, PAGE_SCHEMA)).collect()}
    assert {found[i] for i in range(90)} == {"Story 0 here"}
    assert [found[100 + i] for i in range(1, 7)] == [f"Story {i} here" for i in range(1, 7)]


def test_audit_locates_each_damaged_record(spark):
    records = [(f"f{k}", 700 * i, f"record {k} {i}".encode(), 1) for k in range(2) for i in range(300)]
    schema = "archive string, offset long, record binary, digest int"
    # deliberately corrupted copy: one record changed, one missing, one extra
    broken = [r for r in records if r[:2] != ("f1", 700 * 7)] + [("f1", 5, b"new", 1)]
    broken[10] = (*broken[10][:2], b"changed", 1)
    a, b = (spark.createDataFrame(r, schema) for r in (records, [*broken, broken[0]]))
    found = {(r.archive, r.offset): r for r in fixity.audit(a, b, span=4096, fan_out=4).collect()}
    assert {k: r.damage for k, r in found.items()} == {("f0", 7000): "changed", ("f1", 4900): "missing", ("f1", 5): "extra"}
    assert found["f0", 7000].replica_sha256 == hashlib.sha256(b"changed").hexdigest()
    assert fixity.audit(a, a).count() == fixity.audit(a.limit(0), a.limit(0)).count() == 0
    assert fixity.audit(a, a.limit(0)).count() == len(records)
    nulls = spark.createDataFrame([(None, None, None, 1)], schema)
    assert [r.damage for r in fixity.audit(a.unionByName(nulls), a).collect()] == ["missing"]


def test_hilbert_neighbours_are_one_step_apart():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = curves.hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def brute_force(vectors, k=5):
    ids = np.array(sorted(vectors))
    unit = np.array([vectors[i] for i in ids], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    result = {}
    for at in np.flatnonzero(ids % 50 == 0):
        score = np.round((unit * unit[at]).sum(axis=1), 12)
        score[at] = -9
        result[int(ids[at])] = list(ids[np.lexsort((ids, -score))[:min(k, len(ids) - 1)]])
    return result


def test_search_finds_nine_of_ten_neighbours(spark, monkeypatch):
    monkeypatch.setattr(curves, "CELL_ROWS", 200)
    draw = np.random.default_rng(4)
    vectors = {i: draw.normal(size=16).astype("float32").tolist() for i in range(3000)}
    vectors[51] = vectors[52] = vectors[50]
    odd = {5001: None, 5002: [0.0] * 16, 5003: [float("nan")] * 16, 5004: [None] * 16, 5050: [float("inf")] * 16, 5006: [1.0]}
    df = spark.createDataFrame([(i, v, "x") for i, v in (vectors | odd).items()], "vec_id long, embedding array<float>, cell string")
    found = {}
    for r in sorted(curves.nearest(df, F.col("vec_id") % 50 == 0).collect()):
        found.setdefault(r.query_id, []).append(r.vec_id)
    expected = brute_force(vectors)
    assert found.keys() == expected.keys() and found[50][:2] == [51, 52]
    assert np.mean([len(set(found[q]) & set(expected[q])) / 5 for q in expected]) >= 0.9


@pytest.mark.parametrize("n", [0, 1, 3])
def test_search_of_few_vectors_returns_all(spark, n):
    df = spark.createDataFrame([(50 * i, [1.0, float(i)]) for i in range(n)], "vec_id long, embedding array<float>")
    assert curves.nearest(df, F.col("vec_id") % 50 == 0).count() == n * max(0, n - 1)


def test_copies_of_one_vector_take_the_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(curves, "CELL_ROWS", 50)
    draw = np.random.default_rng(5)
    vectors = {i: [3.0, 1.0, 2.0, 5.0] if i % 3 else draw.normal(size=4).tolist() for i in range(900)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = {}
    for r in sorted(curves.nearest(df, F.col("vec_id") % 50 == 0, recall=1.0).collect()):
        found.setdefault(r.query_id, []).append(r.vec_id)
    expected = brute_force(vectors)
    assert found.keys() == expected.keys()
    assert all(found[q] == [i for i in (1, 2, 4, 5, 7, 8) if i != q][:5] for q in found if q % 3)
    assert np.mean([len(set(found[q]) & set(expected[q])) / 5 for q in expected]) >= 0.9
