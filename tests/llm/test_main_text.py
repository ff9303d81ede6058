import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelgrid.llm.main_text import BlockLabeller, blocks_of, extract, fit_labeller, main_text, path_vector


def test_blocks_follow_markup():
    page = """<!DOCTYPE html><title>no</title><style>p{}</style><script>"</p>"</script><!-- <p>no</p> -->
    <div class="a > b"><p>one &amp;&nbsp;<b>two</b><br>three <p>four</div>five<ul><li>six<li><a href='x'>seven</a></ul></i> <b>tail"""
    found = [(path[-1].split()[0] if path else "", text, linked) for path, text, linked in blocks_of(page)]
    assert found == [
        ("p", "one & two three", 0), ("p", "four", 0), ("", "five", 0), ("li", "six", 0), ("li", "seven", 1), ("", "tail", 0),
    ]
    assert blocks_of(None) == blocks_of("") == blocks_of("<p> </p><script>never closed") == []


def test_self_closed_svg_hides_nothing():
    texts = lambda page: [text for _, text, _ in blocks_of(page)]
    for tag in ("<svg/>", '<svg class="a=b" />', "<svg viewBox='0 0 1 1'/>", "<SVG hidden/>"):
        assert texts(f"<p>one</p>{tag}<p>two</p><svg><text>no</text></svg><p>three</p>") == ["one", "two", "three"]
    assert texts("<p>one</p><svg class=a/><text>no</text></svg><p>two</p><script/>no</script>") == ["one", "two"]


def test_outer_containers_count_at_any_depth():
    deep = ("div",) * 30
    assert (path_vector(("html", "body", "section comments", *deep)) == path_vector(("section comments", "div"))).all()
    assert (path_vector(("section comments", *deep)) != path_vector(deep)).any()


def test_a_very_long_page_needs_little_memory():
    pages = ["<table>" + "<tr><td>a<td>b" * 10_000 + "</table>"] + ["<p>one</p>"] * 127
    tracemalloc.start()
    assert len(extract(BlockLabeller(), pages, {})) == 128
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    pages = [rng.normal(size=(n, 34)).astype(np.float32) for n in (5, 1, 3)]
    labels = [rng.integers(0, 2, len(p)).astype(np.float32) for p in pages]
    model = BlockLabeller()
    model.weights = [w.astype(np.float64) for w in model.weights]
    model.head = model.head.astype(np.float64)

    def loss():
        odds = model.odds(pages)
        return sum(np.log1p(np.exp(odds[: len(y), n])).sum() - y @ odds[: len(y), n] for n, y in enumerate(labels)) / 9

    for weights, gradient in zip([*model.weights, model.head], model.gradients(pages, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept = weights[at]
        weights[at] = kept + 1e-3
        above = loss()
        weights[at] = kept - 1e-3
        assert (above - loss()) / 2e-3 == pytest.approx(gradient[at], rel=0.02)
        weights[at] = kept


def test_article_is_kept_and_the_rest_left_out(spark):
    # Invented pages of layouts that differ from one another.
    long = " ".join(["several plain words follow here"] * 12)
    rows = [
        (0, f"<nav><ul><li><a>Home</a><li><a>News</a></ul></nav><article><h1>Title &lt;1&gt;</h1><p>{long}</p><p>{long}\n x</p></article><footer>(c) us</footer>", f"Title <1>\n\n{long}\n\n{long} x"),
        (1, f"<div class=cookie-notice><p>We use them</p></div><div class=content><p>{long}</p></div><div class=comments><p>first!</p><p>nice read</p></div>", long),
        (2, f"<header><p>Site</p></header><main><p>{long}</p><div class=ad><p>Buy now</p></div><p>{long}</p></main><form><p>Your mail</p></form>", f"{long}\n\n{long}"),
        (3, None, ""), (4, "", ""), (5, "<nav><a>Home</a></nav>", ""), (6, "<article>" + f"<p>{long}</p>" * 3000 + "</article>", "\n\n".join([long] * 3000)),
        (7, f"<article><p>{long}</p><ul><li>one mile long</li><li>two lanes wide</li></ul><p>{long}</p></article>", f"{long}\n\none mile long\n\ntwo lanes wide\n\n{long}"),
        (8, f"<nav><a>Home</a></nav><article><p>{long}</p><table><tr><th>Year<th>Cost<tr><td>2001<td>12</table><p>{long}</p></article>", f"{long}\n\nYear\n\nCost\n\n2001\n\n12\n\n{long}"),
        (9, f"<div class=css-1ab><ul><li><a href=/>Home</a><li><a href=/>News</a><li><a href=/>About us</a></ul></div><div class=css-9x><p>{long}</p><p>{long}</p></div>", f"{long}\n\n{long}"),
        (None, None, ""),
    ]
    pages = spark.createDataFrame([(i, p, "x") for i, p, _ in rows], "page_id long, html string, text string")
    model = fit_labeller(pages)
    found = pages.select("page_id", main_text(model, F.col("html")).alias("main")).collect()
    assert {r.page_id: r.main for r in found} == {i: text for i, _, text in rows}
    assert pages.where("false").select(main_text(model, F.col("html"))).collect() == []
