"""Vector, page, url and mixing operators against brute force on small made-up tables."""

import math
import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from weblytics.llm import dom, main_text, mixing, url_filter
from weblytics.llm.components import connected_components
from weblytics.llm.embedding_dedup import embedding_groups, product_code
from weblytics.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD_VECTORS = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [math.nan] + [1.0] * 15, 1),
               (904, [math.inf] + [1.0] * 15, 1), (905, [1.0] * 16, None), (906, [1.0] * 3, 1), (907, [], 1)]


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(2)
    base = draw.standard_normal((60, 16))
    near = np.concatenate([base, base[:20] + 0.03 * draw.standard_normal((20, 16)), base[:10] * 2, base[:5]])
    return near.astype(np.float32).astype(float)


def test_embedding_links_equal_brute_force(spark, vectors):
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    got = {r.vec_id: r for r in embedding_groups(spark.createDataFrame(rows + ODD_VECTORS, SCHEMA)).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    np.fill_diagonal(linked, False)
    reach = linked | np.eye(len(rows), dtype=bool)
    for _ in range(6):
        reach = reach @ reach
    assert [got[k].n_links for k in range(len(rows))] == linked.sum(axis=1).tolist()
    assert [got[k].component_id for k in range(len(rows))] == reach.argmax(axis=1).tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k, _, _ in ODD_VECTORS)
    assert len(got) == len(rows) + len(ODD_VECTORS)


def _uneven_pairs(count, seed):
    """Pairs of unit vectors just above a cosine of 0.98, nearly all of their length in a quarter of 64 columns."""
    draw = np.random.default_rng(seed)
    scale = np.where(np.arange(64) < 16, 1, 0.02)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    first, other = unit(draw.standard_normal((count, 64)) * scale), draw.standard_normal((count, 64)) * scale
    across = unit(other - (other * first).sum(axis=1, keepdims=True) * first)
    return first, 0.9805 * first + math.sqrt(1 - 0.9805 ** 2) * across


def test_vectors_with_uneven_columns_all_link(spark):
    rows = [(k, v.tolist(), 1) for k, v in enumerate(np.concatenate(_uneven_pairs(400, 8)))]
    got = embedding_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.n_links >= 1 and r.component_id == r.vec_id % 400 for r in got)


@pytest.mark.parametrize("words", [2, 5, 12, 30])  # tables of up to some ten million vectors
def test_uneven_pairs_share_the_filter_of_their_midpoint(words):
    first, second = _uneven_pairs(1000, words)
    code = product_code(64, words)
    best = [table.argmax(axis=1) for table in code.products(first + second)]
    middle = np.ravel_multi_index(best, code.sizes)
    own, others = code.near_filters(first, 0.98), code.near_filters(second, 0.98)
    assert all(m in a and m in b for m, a, b in zip(middle, own, others, strict=True))


def test_nearest_vectors_equal_brute_force(spark, vectors):
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + ODD_VECTORS[:5], SCHEMA)
    got = nearest_vectors(table, F.col("vec_id") % 10 == 0, k=7, shard_rows=30).collect()
    for query in range(0, len(rows), 10):
        products = (vectors * vectors[query]).sum(axis=1)
        want = sorted((-p, k) for k, p in enumerate(products) if k != query)[:7]
        own = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert [(k, s) for _, k, s in own] == [(k, -p) for p, k in want]
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_components_take_the_smallest_node(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, 300), (300, 200), (5, 5), (None, 1), (7, 300)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())
    assert got == {**{k: 100 for k in range(100, 141)}, 7: 7, 200: 7, 300: 7}


def test_mix_reaches_targets_and_caps(spark):
    rows = [(k, "abc"[k % 3] if k % 30 else None, 10 + k % 7) for k in range(3000)]
    rows += [(5000, "tiny", 4), (5001, "empty", 0)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, n long"), F.col("n"), [1.0, 2.0, 3.0])
    by_source = {}
    for r in mixed.collect():
        size, target, taken = by_source.get(r.source, (r.mix_source_size, r.mix_target, 0))
        assert len(r.mix_positions) <= 3 and all(0 <= p <= 1 for p in r.mix_positions)
        by_source[r.source] = size, target, taken + r.n * len(r.mix_positions)
    total = sum(n for _, _, n in rows)
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 and abs(taken - t) <= 17 for s, t, taken in by_source.values())
    assert by_source["tiny"][2] == 12 and by_source[None][1] == 3 * by_source[None][0]
    order = [r.mix_position for r in mixing.in_training_order(mixed).collect()]
    assert order == sorted(order)


def test_copies_are_numbered_in_training_order(spark):
    rows = [(k // 2, "ab"[k % 3 > 1], k % 5) for k in range(400)] + [(7, None, 3), (None, "a", 0), (None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long").repartition(5)
    runs = [mixing.with_places(mixing.mix_sources(docs, F.col("n"), [1.0, 3.0])).collect() for _ in range(2)]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1])) and len(runs[0]) == len(rows)
    assert all(len(r.mix_places) == len(r.mix_positions) for r in runs[0])
    copies = sorted(c for r in runs[0] for c in zip(r.mix_places, r.mix_positions))
    assert [place for place, _ in copies] == list(range(len(copies)))
    assert [due for _, due in copies] == sorted(due for _, due in copies)


def test_urls_follow_the_longest_rule_then_the_list(spark):
    urls = {1: "https://A.example.net/en/1?q#f", 2: "http://example.net/de/", 3: "http://myexample.com/de/2",
            4: "http://www.site.com/Page/?utm_source=x#top", 5: "https://site.com/page", 6: None, 7: "no scheme", 8: ""}
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")]
    listed = spark.createDataFrame([("site.com/Page",), (None,), ("other.com/",)], "canonical string")
    pages = spark.createDataFrame([(k, u, "old") for k, u in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed, rules).collect()}
    assert got == {1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("example.net", "/de/", "net/", "block"),
                   3: ("myexample.com", "/de/2", None, "allow"), 4: ("www.site.com", "/Page/", None, "block"),
                   5: ("site.com", "/page", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
                   8: ("", "", None, "allow")}


def test_addresses_without_a_host_stay_apart(spark):
    urls = ["mailto:a@b.co", "javascript:void(0)", "mailto:x@y.co", "https://www.s.org/a/?ref=1", None]
    pages = spark.createDataFrame([(u, "kept", "kept") for u in urls], "url string, _hit string, found string")
    listed = spark.createDataFrame([("mailto:x@y.co",), ("s.org/a",)], "canonical string")
    judged = url_filter.judge_urls(pages, listed, [])
    assert judged.columns == ["url", "_hit", "found", "host", "path", "rule", "verdict"]
    assert {r.url for r in judged.collect() if r.verdict == "block"} == {"mailto:x@y.co", "https://www.s.org/a/?ref=1"}


def test_a_crowded_filter_still_gives_the_exact_list(spark):
    urls = spark.range(4000).select(F.concat(F.lit("s.org/"), "id").alias("canonical"))
    listed = urls.filter("substring(canonical, 7) % 3 = 0")
    found = url_filter.listed_urls(urls, listed, "canonical", max_blocks=2)  # every bit is set: all pass the filter
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, listed.collect()))


def test_mix_keeps_extra_columns_of_any_name(spark):
    names = ["start_weight", "_start", "_hash", "_bucket", "_key", "row", "id", "mix_note"]
    docs = spark.createDataFrame([(k, "a", 5, *names) for k in range(20)],
                                 "doc_id long, source string, n long, " + ", ".join(f"{c} string" for c in names))
    ordered = mixing.in_training_order(mixing.mix_sources(docs, F.col("n"), [1.0]))
    assert ordered.columns == [*docs.columns, "mix_position"]
    assert sorted(tuple(r)[:-1] for r in ordered.collect()) == sorted(map(tuple, docs.collect()))


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><div id="wrap">
<div class="menu"><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></div>
<div class="content"><h1>Fish &amp; chips</h1><p>{0}<b>bold</b>er.<br>Next   line.<p>{1}</p>
<div class="ad">Buy this now.</div><p>{2}</p></div>
<div class="sidebar"><p>Popular this week.</p></div><section id="comments"><div class="comment"><p>{3}</p></div></section>
<footer>&copy; Site</footer></div></body></html>"""  # a made-up page


def test_main_text_leaves_out_everything_around_the_article(spark):
    draw = np.random.default_rng(6)
    words = ["river", "stone", "walked", "the", "of", "evening", "light", "slowly,", "and", "house."]
    prose = lambda: " ".join(draw.choice(words, 40)) + "."
    rows = [(k, f"<body><nav>a b</nav><article><h1>{prose()[:30]}</h1><p>{prose()}</p><p>{prose()}</p></article></body>")
            for k in range(150)]
    model = main_text.fit_page_model(spark.createDataFrame(rows, "page_id long, html string"))
    a, b, c, comment = (prose() for _ in range(4))
    pages = spark.createDataFrame([(1, PAGE.format(a, b, c, comment)), (2, None), (3, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, model).collect()}
    assert got == {1: f"Fish & chips {a}bolder. Next line. {b} {c}", 2: "", 3: ""}


def _prose(draw, words=40):
    return " ".join(draw.choice(["river", "stone", "walked", "the", "of", "evening", "light", "slowly,", "house."], words)) + "."


@pytest.mark.parametrize("element", ["article", "ARTICLE", "div"])
def test_links_forms_and_menus_with_and_without_marked_articles(spark, element):
    draw = np.random.default_rng(8)
    menu = '<div class="menu"><ul>' + "".join(f'<li><a href="#">{w}</a></li>' for w in ("Home", "News", "Shop")) + "</ul></div>"
    rows = [(k, f"<body>{menu}<{element}><h1>{_prose(draw, 4)}</h1><p>{_prose(draw)}</p><p>{_prose(draw)}</p></{element}></body>")
            for k in range(150)]
    model = main_text.fit_page_model(spark.createDataFrame(rows, "page_id long, html string"))
    a, b = _prose(draw), _prose(draw)
    body = f'<p>{a} <b>Hello</b> <i>big</i> <a href="x">world</a> and<script>1</script> more.</p><p>{b}</p>'
    expected = f"{a} Hello big world and more. {b}"
    pages = [f'<body>{menu}<div class="content">{body}</div><footer>Site</footer></body>',
             f'<title>T</title>{menu}<div class="content">{body}<form><p>Write to us.</p><input></form></div>',
             f'<body><form action="x">{menu}<div class="content">{body}</div></form></body>']
    assert main_text.main_texts(pages, model) == [expected] * 3


def test_decoding_is_the_best_of_all_labellings():
    draw = np.random.default_rng(9)
    for _ in range(200):
        nodes = []
        root = dom.Node("#root", None)
        for _ in range(draw.integers(1, 9)):
            nodes.append(dom.Node("div", draw.choice([root, *nodes])))
        margins = draw.normal(size=len(nodes))
        place = {id(n): k for k, n in enumerate(nodes)}
        allowed = [keep for keep in product((0, 1), repeat=len(nodes))
                   if all(not k or n.parent is root or keep[place[id(n.parent)]] for k, n in zip(keep, nodes))]
        best = max(allowed, key=lambda keep: np.dot(keep, margins))
        assert main_text._decode(nodes, margins) == {id(n) for k, n in zip(best, nodes) if k}


def test_parsing_opens_and_closes_every_element_once():
    opened = "<section>" + "<div>" * 30_000 + "text" + "</main></p></li>" * 30_000
    start = time.perf_counter()
    [run] = [n for n in dom.spoken_nodes(dom.parse_page(opened)) if n.tag == "#text"]
    assert run.text == "text" and time.perf_counter() - start < 20  # climbing at every end tag takes minutes
